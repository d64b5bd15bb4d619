"""Incremental updates to results that depend on per-vehicle event order: sessions and zone transitions.

Both store time intervals partitioned by end time. A new event can only affect intervals that end after it,
so each batch reads partitions from its earliest event onward. This covers the last hour or two when the
topic is consumed in order, and extends further back only as far as the events lag.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from roadledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_epoch,
    time_slot,
    to_epoch,
)
from roadledger.operators.intervals import aggregate_activity_spans, sessionize
from roadledger.operators.joins import lookup_join
from roadledger.operators.sequences import with_previous
from roadledger.operators.slices import slice_and_deduplicate
from roadledger.plans.tracks.points import MAX_GAP_SECONDS, TRACK_ORDER
from roadledger.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, schema
from roadledger.sources.changes import ChangeLog
from roadledger.sources.scratch import materialize, materialize_with_metrics
from roadledger.streaming.revising import with_epoch_hour, compact_and_list_partitions

MOVING_THRESHOLD_KMPH = 20
# Each vehicle's track ends with a sentinel point in this far-future hour, whose `left_zone` is the current zone.
SENTINEL_HOUR = 2**25

SESSION_SCHEMA = schema(
    vin=STRING,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    event_count=LONG,
    max_speed=INT,
    ended_moving=BOOLEAN,
    epoch_day=LONG,
)
_ZONE_SCHEMA = schema(zone_order=LONG, zone_name=STRING)
LINKED_POINT_SCHEMA = schema(
    vin=STRING,
    event_ts=TIMESTAMP,
    message_id=LONG,
    zone=_ZONE_SCHEMA,
    left_ts=TIMESTAMP,
    left_zone=_ZONE_SCHEMA,
    epoch_hour=LONG,
)
TRANSITION_SCHEMA = schema(
    vin=STRING,
    event_ts=TIMESTAMP,
    transition=STRING,
    zone_order=LONG,
    zone_name=STRING,
    epoch_hour=LONG,
)


def revise_sessions(table: ChangeLog, events: DataFrame, batch_id: int) -> None:
    """Extend, merge or create sessions from a batch of events."""
    speed = col("speed_kmph")
    aggregations = (
        count("*").alias("event_count"),
        F.max(speed).cast("int").alias("max_speed"),
        F.max(when(speed > MOVING_THRESHOLD_KMPH, col("event_ts")))
        .eqNullSafe(F.max("event_ts"))
        .alias("ended_moving"),
    )
    spans = aggregate_activity_spans(
        events, "vin", "event_ts", MAX_GAP_SECONDS, *aggregations
    ).drop("slot")
    spans, metrics = materialize_with_metrics(
        spans, reach=F.min(to_epoch("start_ts")) - MAX_GAP_SECONDS
    )
    if metrics["reach"] is None:
        return
    recent_sessions = table.read(
        compact_and_list_partitions(table, metrics["reach"] // DAY, batch_id),
        batch_id,
        spans.select("vin"),
    )
    candidate_sessions = recent_sessions.filter(
        col("end_ts") >= from_epoch(lit(metrics["reach"]))
    )
    merged_sessions = sessionize(
        candidate_sessions.drop("epoch_day").unionByName(spans),
        "vin",
        MAX_GAP_SECONDS,
        F.sum("event_count").alias("event_count"),
        F.max("max_speed").alias("max_speed"),
        F.max(struct("end_ts", "ended_moving"))["ended_moving"].alias("ended_moving"),
    )
    table.revise(
        candidate_sessions,
        merged_sessions.withColumn("epoch_day", time_slot("end_ts", DAY)),
        batch_id,
    )


def _derive_transitions(points: DataFrame) -> DataFrame:
    zone_by_transition = create_map(lit("exit"), "left_zone", lit("enter"), "zone")
    return (
        points.filter(
            f"epoch_hour <> {SENTINEL_HOUR} AND NOT zone.zone_order <=> left_zone.zone_order"
        )
        .select(
            "vin",
            "event_ts",
            explode(zone_by_transition).alias("transition", "zone"),
            "epoch_hour",
        )
        .filter(isnotnull("zone"))
        .select("vin", "event_ts", "transition", "zone.*", "epoch_hour")
    )


def update_transitions(
    alerts_table: ChangeLog, points_table: ChangeLog, events: DataFrame, batch_id: int
) -> None:
    """Merge a batch of zone-tagged events into the stored points and recompute the affected alerts.

    Each point stores its predecessor's timestamp and zone, which avoids scanning back across gaps in the data.
    """
    zone = when(col("is_restricted_zone"), struct("zone_order", "zone_name"))
    new_points = events.select("vin", "event_ts", "message_id", zone.alias("zone"))
    time_bounds = new_points.groupBy("vin").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    time_bounds, metrics = materialize_with_metrics(
        time_bounds, hour=F.min(time_slot("first_ts", HOUR))
    )
    if metrics["hour"] is None:
        return
    recent_points = points_table.read(
        compact_and_list_partitions(points_table, metrics["hour"], batch_id),
        batch_id,
        time_bounds.select("vin"),
    )
    candidate_points = materialize(
        lookup_join(recent_points, time_bounds, ["vin"], "inner").filter(
            "event_ts >= first_ts"
        )
    )
    affected_points = candidate_points.filter("left_ts IS NULL OR left_ts <= last_ts")

    predecessors = affected_points.filter("left_ts < first_ts").select(
        "vin", "left_ts", "left_zone", lit(True)
    )
    new_vehicles = time_bounds.join(
        candidate_points.filter(col("epoch_hour") == SENTINEL_HOUR), "vin", "left_anti"
    )
    sentinels = new_vehicles.select(
        "vin", from_epoch(lit(SENTINEL_HOUR * HOUR)).alias("event_ts")
    )
    combined_points = (
        affected_points.select(*new_points.columns)
        .union(new_points)
        .unionByName(sentinels, allowMissingColumns=True)
    )
    combined_points = combined_points.unionByName(
        predecessors.toDF("vin", "event_ts", "zone", "is_lead_in"),
        allowMissingColumns=True,
    )
    deduplicated_points = slice_and_deduplicate(
        combined_points,
        TRACK_ORDER,
        time_slot("event_ts", MINUTE),
        prefer=["message_id"],
    )
    linked_points = with_previous(
        deduplicated_points, TRACK_ORDER, ["event_ts", "zone"]
    ).filter(isnull("is_lead_in"))
    updated_points = with_epoch_hour(linked_points, "event_ts").select(
        *new_points.columns, "previous.*", "epoch_hour"
    )
    updated_points = materialize(updated_points.toDF(*LINKED_POINT_SCHEMA.names))

    points_table.revise(affected_points, updated_points, batch_id)
    compact_and_list_partitions(alerts_table, metrics["hour"], batch_id)
    alerts_table.revise(
        _derive_transitions(affected_points),
        _derive_transitions(updated_points),
        batch_id,
    )
