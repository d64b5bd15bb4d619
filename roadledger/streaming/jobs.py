"""Streaming jobs for the GPS and telemetry topics.

Each job runs a micro-batch every `trigger` interval until it is stopped or, with the 'catch-up' trigger, until
the backlog is processed. It then returns its output table. Restarting from the same checkpoint resumes
without losing or duplicating rows. Results do not depend on the order in which messages are consumed.

A `target` is append-only. An `output` is a `ChangeLog`; use `current_rows` to read its current state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, pmod, when
from pyspark.sql.types import StructType

from roadledger.functions.times import utc_date
from roadledger.jobs.assignments import refresh_feed_history, read_feed_history
from roadledger.plans.assignments.feed import prune_history_for_batch, with_assignment
from roadledger.plans.events import codecs
from roadledger.plans.events.codecs import GPS_TOPIC, TELEMETRY_TOPIC
from roadledger.plans.events.timeliness import filter_on_time_events, with_outcome
from roadledger.plans.events.units import merge_comparisons, build_partial_comparisons
from roadledger.plans.safety import violations
from roadledger.plans.safety.violations import (
    SPEED_LIMIT_KMPH,
    flag_events,
    safety_violations,
)
from roadledger.plans.safety.zones import tag_zones
from roadledger.plans.tracks.points import has_valid_position
from roadledger.schemas import (
    FACT_SCHEMA,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TELEMETRY_EVENT_SCHEMA,
    schema,
)
from roadledger.sources import files
from roadledger.sources.changes import ChangeLog
from roadledger.sources.scratch import cached
from roadledger.sources.tables import table_path
from roadledger.sources.targets import Target, count_rows, preview
from roadledger.sources.zone_files import load_zones
from roadledger.streaming import aggregates, histories, sinks
from roadledger.streaming.revising import (
    RETENTION_DAYS,
    StateTable,
    with_epoch_hour,
    deduplicate_across_batches,
    upsert_partial_aggregates,
)
from roadledger.streaming.sinks import (
    WITHOUT_PAUSE,
    validate_checkpoint_output,
    run_stream,
    write_batch,
)
from roadledger.streaming.topics import LATEST, Source, read_event_stream, skip_backlog
from roadledger.streaming.zone_editions import ZoneVersions

POSITION_BUCKETS = 4


def watch_violations(
    spark: SparkSession,
    source: Source,
    zones: str,
    target: Target,
    checkpoint: str,
    topic: str = GPS_TOPIC,
    limit: float = SPEED_LIMIT_KMPH,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Append every speeding or restricted-zone event to the fact table. Zones are read once at startup."""
    validate_checkpoint_output(spark, checkpoint, target)
    facts = safety_violations(
        read_event_stream(spark, source, topic), load_zones(spark, zones), limit
    )
    run_stream(sinks.batch_sink(facts, target), checkpoint, trigger)
    return target.read(spark, facts.schema)


def watch_violations_with_editions(
    spark: SparkSession,
    source: Source,
    zones: str,
    editions: str,
    target: Target,
    checkpoint: str,
    topic: str = GPS_TOPIC,
    limit: float = SPEED_LIMIT_KMPH,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Append violations to the fact table, picking up new zone file versions without a restart.

    Each batch scans the `editions` directory for files named `yyyyMMddTHHmmssZ_ID.json`. A message uses the version
    in effect at the earlier of its event time and arrival time, with ties going to the higher ID, or `zones` if no
    version is in effect yet. Unreadable versions are logged and skipped. Existing facts are never updated.
    """
    validate_checkpoint_output(spark, checkpoint, target)
    zone_versions = ZoneVersions(load_zones(spark, zones), editions)

    def append_violations(batch_df: DataFrame, batch_id: int) -> None:
        zone_versions.refresh()
        tagged_events = zone_versions.tag(batch_df, least("event_ts", "received_at"))
        flagged_events = violations.flag_violation(
            violations.flag_overspeed(tagged_events, limit)
        )
        with cached(
            violations.build_violation_facts(flagged_events, "message_id", "edition_id")
        ) as facts:
            write_batch(facts, target, batch_id)

    events = _read_gps_events(spark, source, topic).drop(
        "payload", "message_key", "event_type"
    )
    run_stream(sinks.for_each_batch(events, append_violations), checkpoint, trigger)
    return target.read(
        spark, StructType([*schema(message_id=LONG, edition_id=LONG), *FACT_SCHEMA])
    )


def telemetry_monitor(
    spark: SparkSession,
    source: Source,
    checkpoint: str,
    target: Target | None = None,
    topic: str = TELEMETRY_TOPIC,
    start: str = LATEST,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame | None:
    """Print the first decoded telemetry events of each batch, and write all events to `target` if given.

    `start` applies only to the first run: 'latest' reads only new records, 'earliest' includes the backlog.
    """
    messages = read_event_stream(spark, source, topic, start=start)
    events = codecs.decode_telemetry(messages).select(*TELEMETRY_EVENT_SCHEMA.names)
    if target:
        validate_checkpoint_output(spark, checkpoint, target)
    if start == LATEST and source.format != "kafka":
        skip_backlog(messages, checkpoint)

    def write_and_preview(batch_df: DataFrame, batch_id: int) -> None:
        if write_batch(batch_df, target, batch_id):
            preview(batch_df, sinks.CONSOLE_ROWS)

    sink = (
        sinks.for_each_batch(events, write_and_preview)
        if target
        else sinks.console_sink(events)
    )
    run_stream(sink, checkpoint, trigger)
    return target.read(spark, TELEMETRY_EVENT_SCHEMA) if target else None


def record_topics(
    spark: SparkSession,
    source: Source,
    data_dir: str,
    checkpoint: str,
    gps_topic: str = GPS_TOPIC,
    telemetry_topic: str = TELEMETRY_TOPIC,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Ingest unfiltered messages into `topic_messages` and `gps_pings` for the batch reports. Return the pings."""
    raw_target, pings_target = (
        Target(table_path(data_dir, name)) for name in ("topic_messages", "gps_pings")
    )
    validate_checkpoint_output(spark, checkpoint, raw_target, pings_target)
    canonical_topic = when(col("topic") == gps_topic, GPS_TOPIC).otherwise(
        TELEMETRY_TOPIC
    )
    messages = read_event_stream(spark, source, gps_topic, telemetry_topic).withColumn(
        "topic", canonical_topic
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, raw_target, batch_id)
        events = codecs.parse_gps_events(
            batch_df.filter(col("topic") == GPS_TOPIC)
        ).withColumnRenamed("message_id", "ping_id")
        write_batch(
            events.select(*TABLE_SCHEMAS["gps_pings"].names), pings_target, batch_id
        )

    run_stream(sinks.for_each_batch(messages, ingest_batch), checkpoint, trigger)
    return pings_target.read(spark, TABLE_SCHEMAS["gps_pings"])


def archive_events(
    spark: SparkSession,
    source: Source,
    target: Target,
    dead_letters: Target,
    checkpoint: str,
    gps_topic: str = GPS_TOPIC,
    telemetry_topic: str = TELEMETRY_TOPIC,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Archive valid events by date and dead-letter the rest with their payload. Return each message's outcome."""
    validate_checkpoint_output(spark, checkpoint, target, dead_letters)
    events = with_outcome(
        _read_conformed_events(spark, source, gps_topic, telemetry_topic)
    )
    is_valid = col("outcome").isin("on_time", "late")

    def build_archive_records(df: DataFrame) -> DataFrame:
        return (
            df.filter(is_valid)
            .drop("payload")
            .withColumn("event_date", utc_date("event_ts"))
        )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        total_count, valid_count = count_rows(batch_df, sound_events=is_valid).first()
        write_batch(
            build_archive_records(batch_df),
            target,
            batch_id,
            ["event_date"],
            row_count=valid_count,
        )
        write_batch(
            batch_df.filter(~is_valid),
            dead_letters,
            batch_id,
            row_count=total_count - valid_count,
        )

    run_stream(sinks.for_each_batch(events, route_batch), checkpoint, trigger)
    archived_events = target.read(spark, build_archive_records(events).schema)
    all_events = archived_events.unionByName(
        dead_letters.read(spark, events.schema), allowMissingColumns=True
    )
    return all_events.select("message_id", "topic", "vehicle_id", "event_ts", "outcome")


def deduplicate_events(
    spark: SparkSession,
    source: Source,
    target: Target,
    checkpoint: str,
    topic: str = GPS_TOPIC,
    retention_days: float = RETENTION_DAYS,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Append on-time GPS readings, deduplicated within and across batches."""
    validate_checkpoint_output(spark, checkpoint, target)
    events = filter_on_time_events(_read_gps_events(spark, source, topic)).select(
        *aggregates.READING_COLUMNS
    )
    dedup_state = _open_dedup_state(
        with_epoch_hour(events, "event_ts"), checkpoint, retention_days
    )

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        readings = with_epoch_hour(aggregates.distinct_events(batch_df), "event_ts")
        write_batch(
            deduplicate_across_batches(
                dedup_state.at_batch(batch_id), readings, batch_id
            ).drop("epoch_hour"),
            target,
            batch_id,
        )

    run_stream(sinks.for_each_batch(events, append_new_readings), checkpoint, trigger)
    return target.read(spark, events.schema)


def count_violations(
    spark: SparkSession,
    source: Source,
    zones: str,
    output: str,
    checkpoint: str,
    topic: str = GPS_TOPIC,
    limit: float = SPEED_LIMIT_KMPH,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Maintain 15-minute violation counts per driver. Return the windows with at least one violation."""
    flagged_events = flag_events(
        filter_on_time_events(_read_gps_events(spark, source, topic)),
        load_zones(spark, zones),
        limit,
    )
    events = flagged_events.select(
        "event_ts", "driver_id", "is_overspeeding", "is_restricted_zone", "is_violation"
    )

    def count_by_window(df: DataFrame) -> DataFrame:
        return with_epoch_hour(aggregates.violation_windows(df), "window_start")

    table = _open_output(
        spark,
        output,
        checkpoint,
        count_by_window(events).schema,
        "epoch_hour",
        "window_start",
        "driver_id",
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        upsert_partial_aggregates(
            table,
            count_by_window(batch_df),
            partial(aggregates.added_up, keys=table.keys),
            batch_id,
        )

    run_stream(sinks.for_each_batch(events, upsert_counts), checkpoint, trigger)
    return table.read().filter("violations > 0").drop("epoch_hour")


def count_zone_occupancy(
    spark: SparkSession,
    source: Source,
    zones: str,
    output: str,
    checkpoint: str,
    topic: str = GPS_TOPIC,
    retention_days: float = RETENTION_DAYS,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Maintain exact distinct vehicle counts per zone in 30-minute sliding windows."""
    tagged_events = tag_zones(
        filter_on_time_events(_read_gps_events(spark, source, topic)),
        load_zones(spark, zones),
    )
    events = tagged_events.select(
        "event_ts", "vehicle_id", "is_restricted_zone", "zone_order", "zone_name"
    )
    group_keys = ["epoch_hour", "window_start", "zone_order", "zone_name"]

    def count_by_vehicle(df: DataFrame) -> DataFrame:
        return with_epoch_hour(
            aggregates.count_zone_events_by_window(df), "window_start"
        )

    output_schema = schema(
        count_by_vehicle(events).select(*group_keys).schema,
        vehicles=LONG,
        event_count=LONG,
    )
    table = _open_output(spark, output, checkpoint, output_schema, *group_keys)
    dedup_state = _open_dedup_state(
        count_by_vehicle(events).drop("event_count"), checkpoint, retention_days
    )
    sum_by_key = partial(aggregates.added_up, keys=group_keys)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_vehicles = deduplicate_across_batches(
            dedup_state.at_batch(batch_id),
            count_by_vehicle(batch_df).drop("event_count"),
            batch_id,
        )
        increments = new_vehicles.withColumn("vehicles", lit(1)).unionByName(
            count_by_vehicle(batch_df), allowMissingColumns=True
        )
        upsert_partial_aggregates(
            table, sum_by_key(increments.drop("vehicle_id")), sum_by_key, batch_id
        )

    run_stream(sinks.for_each_batch(events, upsert_counts), checkpoint, trigger)
    return table.read().drop("epoch_hour")


def compare_topics(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    gps_topic: str = GPS_TOPIC,
    telemetry_topic: str = TELEMETRY_TOPIC,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Maintain a per-minute comparison of each vehicle's GPS and telemetry readings."""
    speeds = build_partial_comparisons(
        filter_on_time_events(_read_gps_events(spark, source, gps_topic)),
        filter_on_time_events(_read_telemetry_events(spark, source, telemetry_topic)),
    )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return with_epoch_hour(merge_comparisons(partials_df), "minute_ts")

    table = _open_output(
        spark,
        output,
        checkpoint,
        merge_partials(speeds).schema,
        "epoch_hour",
        "vin",
        "minute_ts",
    )
    sink = sinks.for_each_batch(
        speeds,
        lambda batch_df, batch_id: upsert_partial_aggregates(
            table, merge_partials(batch_df), merge_partials, batch_id
        ),
    )
    run_stream(sink, checkpoint, trigger)
    return table.read().drop("epoch_hour")


def track_positions(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    gps_topic: str = GPS_TOPIC,
    telemetry_topic: str = TELEMETRY_TOPIC,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Maintain each vehicle's last known position across both topics."""
    reports = aggregates.filter_position_reports(
        _read_conformed_events(spark, source, gps_topic, telemetry_topic)
    )
    reports = reports.withColumn("bucket", pmod(F.hash("vin"), lit(POSITION_BUCKETS)))
    validate_checkpoint_output(spark, checkpoint, Target(output))
    table = ChangeLog.open(
        spark,
        output,
        reports.schema,
        "bucket",
        "vin",
        newest_by=aggregates.POSITION_ORDER,
    )

    def upsert_positions(batch_df: DataFrame, batch_id: int) -> None:
        table.compact(table.table.partitions(), batch_id)
        table.add(aggregates.latest_positions(batch_df), batch_id)

    run_stream(sinks.for_each_batch(reports, upsert_positions), checkpoint, trigger)
    return table.read().drop("bucket")


def track_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    topic: str = TELEMETRY_TOPIC,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Maintain a table of driving sessions, including open ones, and flag those that ended while moving."""
    events = _filter_vehicle_events(
        _read_telemetry_events(spark, source, topic)
    ).select("vin", "event_ts", "speed_kmph")
    table = _open_output(
        spark,
        output,
        checkpoint,
        histories.SESSION_SCHEMA,
        "epoch_day",
        "vin",
        "start_ts",
    )
    run_stream(
        sinks.for_each_batch(events, partial(histories.revise_sessions, table)),
        checkpoint,
        trigger,
    )
    return table.read().drop("epoch_day")


def watch_geofences(
    spark: SparkSession,
    source: Source,
    zones: str,
    output: str,
    checkpoint: str,
    topic: str = GPS_TOPIC,
    retention_days: float = RETENTION_DAYS,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Emit one alert when a vehicle enters a restricted zone and one when it exits."""
    positions = _filter_vehicle_events(_read_gps_events(spark, source, topic)).filter(
        has_valid_position()
    )
    positions = positions.select(
        "vin", "event_ts", "message_id", "latitude", "longitude"
    )
    events = tag_zones(positions, load_zones(spark, zones))
    point_keys = "epoch_hour", "vin", "event_ts"
    alerts_table = _open_output(
        spark,
        output,
        checkpoint,
        histories.TRANSITION_SCHEMA,
        *point_keys,
        "transition",
    )
    points_table = ChangeLog.open(
        spark,
        files.join(checkpoint, "points"),
        histories.LINKED_POINT_SCHEMA,
        *point_keys,
    )
    points_state = StateTable(
        points_table, retention_days, lasting=[str(histories.SENTINEL_HOUR)]
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        histories.update_transitions(
            alerts_table, points_state.at_batch(batch_id), batch_df, batch_id
        )

    run_stream(sinks.for_each_batch(events, update_alerts), checkpoint, trigger)
    return alerts_table.read().drop("epoch_hour")


def watch_drivers(
    spark: SparkSession,
    source: Source,
    data_dir: str,
    target: Target,
    checkpoint: str,
    topic: str = TELEMETRY_TOPIC,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Alert when the reported driver differs from the assigned driver, based on the assignment feed landed so far.

    The job maintains its own assignment history, refreshed at the start of a batch if the feed table has changed.
    """
    validate_checkpoint_output(spark, checkpoint, target)
    history_path, feed_path, last_fingerprint = (
        files.join(checkpoint, "history"),
        table_path(data_dir, "assignment_feed"),
        None,
    )
    events = (
        _read_telemetry_events(spark, source, topic)
        .select("message_id", "vehicle_id", "event_ts", "driver_id")
        .toDF("message_id", "vin", "event_ts", "reported_driver")
        .dropna(subset=["vin", "event_ts", "reported_driver"])
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_fingerprint
        if (
            fingerprint := (
                files.get_folder_size(spark, feed_path),
                files.get_modification_time(spark, feed_path),
            )
        ) != last_fingerprint:
            refresh_feed_history(spark, data_dir, history_path)
            last_fingerprint = fingerprint
        assignment_history = prune_history_for_batch(
            read_feed_history(spark, history_path), batch_df, "event_ts"
        )
        with cached(
            with_assignment(batch_df, assignment_history, "event_ts").filter(
                "assigned_driver <> reported_driver"
            )
        ) as alerts:
            write_batch(alerts, target, batch_id)

    run_stream(sinks.for_each_batch(events, append_alerts), checkpoint, trigger)
    return target.read(
        spark, schema(events.schema, assigned_driver=STRING, region=STRING)
    )


def _read_gps_events(spark: SparkSession, source: Source, topic: str) -> DataFrame:
    return codecs.parse_gps_events(read_event_stream(spark, source, topic))


def _read_telemetry_events(
    spark: SparkSession, source: Source, topic: str
) -> DataFrame:
    return codecs.telemetry_events(read_event_stream(spark, source, topic))


def _read_conformed_events(
    spark: SparkSession, source: Source, gps_topic: str, telemetry_topic: str
) -> DataFrame:
    messages = read_event_stream(spark, source, gps_topic, telemetry_topic)
    return codecs.conform_events(messages, gps_topic, telemetry_topic)


def _filter_vehicle_events(events: DataFrame) -> DataFrame:
    return (
        filter_on_time_events(events)
        .withColumnRenamed("vehicle_id", "vin")
        .filter(isnotnull("vin"))
    )


def _open_output(
    spark: SparkSession, output: str, checkpoint: str, columns: StructType, *keys: str
) -> ChangeLog:
    validate_checkpoint_output(spark, checkpoint, Target(output))
    return ChangeLog.open(spark, output, columns, *keys)


def _open_dedup_state(
    df: DataFrame, checkpoint: str, retention_days: float
) -> StateTable:
    """Open a deduplication state table with the schema of `df` in the checkpoint directory."""
    keys = df.drop("epoch_hour").columns
    path = files.join(checkpoint, "seen")
    return StateTable(
        ChangeLog.open(df.sparkSession, path, df.schema, "epoch_hour", *keys),
        retention_days,
    )
