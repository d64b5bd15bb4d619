"""Tests that streaming output matches the batch result regardless of micro-batching, restarts and replays."""

import json
import logging
from datetime import UTC, date, datetime
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from roadledger.jobs.assignments import read_feed_history
from roadledger.plans.assignments.feed import prune_history_for_batch
from roadledger.schemas import TABLE_SCHEMAS
from roadledger.sources import changes, landing
from roadledger.sources.tables import table_path
from roadledger.sources.targets import Target
from roadledger.streaming import jobs
from roadledger.streaming.folding import fold_live_violations
from roadledger.streaming.fuel_alerts import watch_fuel
from roadledger.streaming.sinks import CATCH_UP, write_batch
from roadledger.streaming.topics import (
    Source,
    as_messages,
    publish_events,
    reader_options,
)
from roadledger.streaming.zone_editions import format_version_filename
from tests.building import (
    at,
    append_messages,
    create_df,
    make_message,
    collect_sorted_rows,
    table,
    write_file,
    write_tables,
)
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.counting import counted_work
from tests.stopping import stopped_at

JOBS = {
    "live_violations": (jobs.watch_violations, ["zones", "target"]),
    "telemetry_events": (jobs.telemetry_monitor, ["target", "start"]),
    "message_outcomes": (jobs.archive_events, ["target", "dead_letters"]),
    "distinct_events": (jobs.deduplicate_events, ["target"]),
    "violation_windows": (jobs.count_violations, ["zones", "output"]),
    "zone_occupancy": (jobs.count_zone_occupancy, ["zones", "output"]),
    "topic_comparison": (jobs.compare_topics, ["output"]),
    "latest_positions": (jobs.track_positions, ["output"]),
    "driving_sessions": (jobs.track_sessions, ["output"]),
    "zone_transitions": (jobs.watch_geofences, ["zones", "output"]),
    "unassigned_drivers": (jobs.watch_drivers, ["data_dir", "target"]),
}
EVENT_TIME_JOBS = (
    "distinct_events",
    "violation_windows",
    "zone_occupancy",
    "topic_comparison",
    "driving_sessions",
    "zone_transitions",
)
YARD = {"zone_name": "yard", "min_lat": 1, "max_lat": 2, "min_long": 1, "max_long": 2}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends messages and runs a job on all available input, reusing one checkpoint."""

    def append_and_run(job, messages, **job_kwargs) -> DataFrame:
        if len(messages):
            append_messages(messages, tmp_path / "topics")
        source = Source(str(tmp_path / "topics"))
        checkpoint = str(tmp_path / "checkpoint")
        return job(
            spark, source=source, checkpoint=checkpoint, trigger=CATCH_UP, **job_kwargs
        )

    return append_and_run


@pytest.fixture
def zone_file(tmp_path):
    return write_file(tmp_path / "zones.json", json.dumps([YARD], indent=2))


def make_gps_message(message_id, arrival_second, event_second, lat=5, speed=50):
    event_ts = at(event_second).isoformat()
    return make_message(
        message_id,
        "gps",
        arrival_second,
        vehicle_id="V",
        latitude=lat,
        longitude=1,
        speed_kmph=speed,
        timestamp=event_ts,
    )


def make_telemetry_message(message_id, arrival_second, event_second, speed=50, vin="V"):
    return make_message(
        message_id,
        "telemetry",
        arrival_second,
        vin=vin,
        speed=speed,
        event_timestamp=at(event_second).isoformat(),
    )


def job_and_arguments(name, data_dir, output_dir):
    job, required_args = JOBS[name]
    available_args = {
        "zones": table_path(data_dir, "restricted_zones"),
        "data_dir": data_dir,
        "target": Target(str(output_dir / "table")),
        "dead_letters": Target(str(output_dir / "dead")),
        "output": str(output_dir / "table"),
        "start": "earliest",
    }
    return job, {arg: available_args[arg] for arg in required_args}


@pytest.fixture
def while_running(monkeypatch, tmp_path):
    """Return a function that schedules steps during the next streaming query, each followed by a micro-batch."""

    def schedule_steps(*steps) -> None:
        def run_stream(writer, checkpoint, _trigger) -> None:
            query = writer.option("checkpointLocation", checkpoint).start()
            try:
                for step in steps:
                    query.processAllAvailable()
                    append_messages(step(), tmp_path / "topics")
                query.processAllAvailable()
            finally:
                query.stop()

        monkeypatch.setattr(jobs, "run_stream", run_stream)

    return schedule_steps


@pytest.mark.parametrize("name", EVENT_TIME_JOBS)
def test_no_data_loss_when_partitions_lag_by_days(
    spark, feed, data_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(changes, "SPARE_FILES", 2)
    job, job_kwargs = job_and_arguments(name, data_dir, tmp_path)
    messages = pq.read_table(table_path(data_dir, "topic_messages"))
    # Partition by key, but assign every seventh message round-robin so a vehicle's own events also arrive out of order.
    indexed_keys = enumerate(messages["message_key"].to_pylist())
    partition_ids = (
        np.array(
            [
                index if index % 7 == 0 else crc32(str(key).encode())
                for index, key in indexed_keys
            ]
        )
        % 4
    )
    for partition in range(3):
        feed(job, messages.filter(partition_ids == partition), **job_kwargs)
    with stopped_at(type(spark.range(0)), "unpersist"):
        feed(job, messages.filter(partition_ids == 3), **job_kwargs)
    assert_matches_sql(feed(job, [], **job_kwargs), name, data_dir)
    spark.catalog.clearCache()


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_batch_result_after_restarts_and_replay(
    spark, feed, rough_dir, tmp_path, name
):
    job, job_kwargs = job_and_arguments(name, rough_dir, tmp_path)
    messages = pq.read_table(table_path(rough_dir, "topic_messages")).sort_by(
        "received_at"
    )
    first_split = len(messages) // 5
    second_split = len(messages) * 3 // 4

    feed(job, messages[:first_split], **job_kwargs)
    # A batch is unpersisted after all its writes but before its offsets are committed, so failing here forces a replay.
    with stopped_at(type(spark.range(0)), "unpersist"):
        feed(job, messages[first_split:second_split], **job_kwargs)
    assert_matches_sql(
        feed(job, messages[second_split:], **job_kwargs),
        name,
        rough_dir,
        ignoring=["ingestion_time"],
    )
    spark.catalog.clearCache()


def test_only_batches_with_violations_are_written_and_logged(
    spark, feed, zone_file, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "roadledger")
    job_kwargs = {"zones": zone_file, "target": Target(str(tmp_path / "facts"))}
    assert feed(
        jobs.watch_violations, [make_gps_message(1, 0, 0)], **job_kwargs
    ).isEmpty()
    assert not (tmp_path / "facts").exists() and not caplog.messages

    violations_df = feed(
        jobs.watch_violations,
        [make_gps_message(2, 1, 1, lat=1), make_gps_message(3, 1, 1, speed=111)],
        **job_kwargs,
    )
    assert collect_sorted_rows(violations_df, "zone_name") == [(None,), ("yard",)]
    assert caplog.messages[0].startswith("batch_id=1 rows=2")
    with pytest.raises(ValueError, match="not empty"):
        jobs.watch_violations(
            spark,
            Source(str(tmp_path / "topics")),
            checkpoint=str(tmp_path / "other"),
            **job_kwargs,
        )


def test_archive_counts_batch_once_for_both_outputs(spark, feed, tmp_path):
    job_kwargs = {
        "target": Target(str(tmp_path / "events")),
        "dead_letters": Target(str(tmp_path / "dead")),
    }
    append_messages(
        [make_gps_message(1, 0, 0), make_telemetry_message(2, 0, 0, vin=None)],
        tmp_path / "topics",
    )
    with counted_work(spark) as metrics:
        feed(jobs.archive_events, [], **job_kwargs)
    # Expected stages: one to decode, two to count, two to write the archive and one to write the dead letters.
    assert 0 < metrics["stages"] <= 6


def test_archive_skips_empty_outputs_and_keeps_duplicate_and_invalid_messages(
    spark, feed, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "roadledger")
    events_dir = tmp_path / "events"
    dead_letter_dir = tmp_path / "dead"
    job_kwargs = {
        "target": Target(str(events_dir)),
        "dead_letters": Target(str(dead_letter_dir)),
    }
    # These malformed payloads are synthetic test data.
    malformed_messages = [
        (message_id, "gps", None, payload, at(0))
        for message_id, payload in enumerate([None, b"", b'{"vehicle_id": '])
    ]
    feed(jobs.archive_events, malformed_messages, **job_kwargs)
    assert not events_dir.exists()
    feed(
        jobs.archive_events,
        [make_gps_message(3, 0, 0), make_gps_message(3, 0, 0)],
        **job_kwargs,
    )
    feed(jobs.archive_events, [make_message(4, "another topic", 0)], **job_kwargs)
    feed(
        jobs.archive_events,
        [
            make_gps_message(5, 901, 0),
            make_gps_message(6, 0, 901),
            make_telemetry_message(7, 0, 0, vin=None),
        ],
        **job_kwargs,
    )

    expected_writes = [
        (0, 3, dead_letter_dir),
        (1, 2, events_dir),
        (3, 1, events_dir),
        (3, 2, dead_letter_dir),
    ]
    assert caplog.messages == [
        f"batch_id={batch_id} rows={row_count} target={path}"
        for batch_id, row_count, path in expected_writes
    ]
    assert sorted(path.name for path in dead_letter_dir.iterdir()) == [
        "batch_id=0",
        "batch_id=3",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(events_dir)), "message_id", "outcome"
    ) == [(3, "on_time")] * 2 + [(5, "late")]
    unreadable_df = spark.read.parquet(str(dead_letter_dir)).where(
        "outcome = 'unreadable'"
    )
    assert (
        collect_sorted_rows(unreadable_df, *TABLE_SCHEMAS["topic_messages"].names)
        == malformed_messages
    )


def test_live_violations_are_incrementally_compacted_by_day(
    spark, feed, rough_dir, tmp_path
):
    live_dir = tmp_path / "live"
    compacted_dir = tmp_path / "folded"
    job_kwargs = {
        "zones": table_path(rough_dir, "restricted_zones"),
        "target": Target(str(live_dir)),
    }
    assert fold_live_violations(spark, str(live_dir), str(compacted_dir)).isEmpty()

    messages = pq.read_table(table_path(rough_dir, "topic_messages"))
    chunk_size = len(messages) // 3
    feed(jobs.watch_violations, messages[:chunk_size], **job_kwargs)
    feed(jobs.watch_violations, messages[chunk_size:-chunk_size], **job_kwargs)
    fold_live_violations(spark, str(live_dir), str(compacted_dir))
    # This deliberately corrupt file fails the test if an already compacted batch is read again.
    write_file(live_dir / "batch_id=0" / "junk.parquet", "junk")
    feed(jobs.watch_violations, messages[chunk_size:], **job_kwargs)

    violations_df = fold_live_violations(spark, str(live_dir), str(compacted_dir))
    assert_matches_sql(
        violations_df, "folded_violations", rough_dir, ignoring=["ingestion_time"]
    )
    assert all(
        len(list(partition_dir.glob("*.parquet"))) == 1
        for partition_dir in compacted_dir.glob("event_date=*")
    )


def test_new_live_directory_is_compacted_from_first_batch(spark, tmp_path):
    for name, batch_id in (("old", 7), ("new", 0)):
        write_batch(
            create_df("vin string", [(name,)]), Target(str(tmp_path / name)), batch_id
        )
        violations_df = fold_live_violations(
            spark, str(tmp_path / name), str(tmp_path / "folded")
        )
    assert collect_sorted_rows(violations_df, "vin") == [("new",), ("old",)]


def test_monitor_can_start_from_latest_offset(feed, tmp_path, capsys):
    target = Target(str(tmp_path / "seen"))
    assert feed(
        jobs.telemetry_monitor,
        [make_telemetry_message(0, 0, 0, vin="backlog")],
        target=target,
    ).isEmpty()
    new_messages = [
        make_telemetry_message(n, n, n, vin=f"a vehicle with a very long name {n}")
        for n in range(1, 31)
    ]
    assert feed(jobs.telemetry_monitor, new_messages, target=target).count() == 30
    assert capsys.readouterr().out.count("a vehicle with a very long name") == 20


def test_monitor_reads_text_source_with_optional_target(spark, tmp_path):
    write_file(tmp_path / "lines" / "a.txt", '{"vin": "V", "speed": 7}', "no JSON")
    source = Source(str(tmp_path / "lines"), "text")
    assert (
        jobs.telemetry_monitor(
            spark, source, str(tmp_path / "shown"), start="earliest", trigger=CATCH_UP
        )
        is None
    )
    assert (tmp_path / "shown" / "commits" / "0").exists()
    events_df = jobs.telemetry_monitor(
        spark,
        source,
        str(tmp_path / "kept"),
        Target(str(tmp_path / "t")),
        start="earliest",
        trigger=CATCH_UP,
    )
    assert collect_sorted_rows(events_df, "vin", "speed") == [(None, None), ("V", 7)]


def test_clock_skew_does_not_drop_on_time_events(feed, tmp_path):
    job_kwargs = {"target": Target(str(tmp_path / "t"))}
    feed(
        jobs.deduplicate_events,
        [
            make_gps_message(1, 1_000, 1_900),
            make_gps_message(2, 1_000, 90_000),
            make_gps_message(3, 1_000, 500),
        ],
        **job_kwargs,
    )
    events_df = feed(
        jobs.deduplicate_events,
        [
            make_gps_message(4, 1_000, 100),
            make_gps_message(5, 1_400, 500),
            make_gps_message(6, 1_400, 499),
        ],
        **job_kwargs,
    )
    assert collect_sorted_rows(events_df, "event_ts") == [
        (at(100),),
        (at(500),),
        (at(1_900),),
    ]


@pytest.mark.parametrize("job", [jobs.compare_topics, jobs.track_sessions])
def test_future_timestamp_drops_no_events_and_batch_writes_only_changed_rows(
    spark, feed, tmp_path, job
):
    output = str(tmp_path / "t")
    feed(
        job,
        [
            make_telemetry_message(0, 50_000, 50_000),
            *(make_telemetry_message(n, 0, 0, vin=str(n)) for n in range(1, 9)),
        ],
        output=output,
    )
    assert (
        feed(job, [make_telemetry_message(9, 0, 0)], output=output).count()
        == spark.read.parquet(output).count()
        == 10
    )


def test_mid_stream_driver_reassignment_raises_no_false_alert(
    spark, feed, while_running, tmp_path
):
    def make_driver_message(message_id, event_second, driver_id):
        return make_message(
            message_id,
            "telemetry",
            event_second,
            vin="V",
            driver_id=driver_id,
            event_timestamp=at(event_second).isoformat(),
        )

    def reassign_driver():
        write_tables(
            tmp_path / "data", assignment_feed=[old_assignment, new_assignment]
        )
        return [
            make_driver_message(2, 100, "new"),
            make_driver_message(3, 100, "old"),
            make_driver_message(4, 99, "old"),
        ]

    old_assignment = "V", "old", 0, None, 1, None, date(2024, 12, 15)
    new_assignment = (
        "V",
        "new",
        int(at(100).timestamp()),
        None,
        1,
        None,
        date(2024, 12, 16),
    )
    data_dir = write_tables(tmp_path / "data", assignment_feed=[old_assignment])
    while_running(reassign_driver)
    alerts_df = feed(
        jobs.watch_drivers,
        [make_driver_message(1, 0, "new")],
        data_dir=data_dir,
        target=Target(str(tmp_path / "t")),
    )
    assert collect_sorted_rows(alerts_df, "message_id", "assigned_driver") == [
        (1, "old"),
        (3, "new"),
    ]

    history_df = read_feed_history(spark, str(tmp_path / "checkpoint" / "history"))
    assert "GreaterThan(end_timestamp" in get_physical_plan(
        prune_history_for_batch(history_df, alerts_df, "event_ts")
    )


def test_zone_versions_apply_from_effective_time_without_restart(
    feed, while_running, zone_file, tmp_path, caplog
):
    def publish_zone_versions():
        field_zone_json = json.dumps(
            [None, YARD | {"zone_name": "field", "max_lat": 5}], indent=2
        )
        # The last version's JSON is deliberately truncated.
        for version_id, effective_second, content in [
            (1, 100, "[]"),
            (2, 100, field_zone_json),
            (3, 300, "[]"),
            (4, 200, "[{"),
        ]:
            write_file(
                tmp_path
                / "editions"
                / format_version_filename(version_id, at(effective_second)),
                content,
            )
        return [
            make_gps_message(3, 100, 100),
            make_gps_message(4, 250, 99, lat=1),
            make_gps_message(5, 250, 9_000),
            make_gps_message(6, 300, 300, lat=1),
        ]

    job_kwargs = {
        "zones": zone_file,
        "editions": str(tmp_path / "editions"),
        "target": Target(str(tmp_path / "t")),
    }
    while_running(publish_zone_versions)
    feed(
        jobs.watch_violations_with_editions,
        [make_gps_message(1, 0, 0, lat=1), make_gps_message(2, 0, 0)],
        **job_kwargs,
    )
    assert "skipped zone edition" in caplog.text
    while_running()
    violations_df = feed(
        jobs.watch_violations_with_editions,
        [make_gps_message(7, 400, 150), make_gps_message(8, 400, 400, speed=111)],
        **job_kwargs,
    )
    assert collect_sorted_rows(
        violations_df, "message_id", "edition_id", "zone_name"
    ) == [
        (1, None, "yard"),
        (3, 2, "field"),
        (4, None, "yard"),
        (5, 2, "field"),
        (7, 2, "field"),
        (8, 3, None),
    ]


def test_late_event_merges_two_sessions(feed, tmp_path):
    def run_and_collect_sessions(*messages):
        sessions_df = feed(
            jobs.track_sessions, list(messages), output=str(tmp_path / "t")
        )
        return collect_sorted_rows(
            sessions_df, "start_ts", "end_ts", "event_count", "ended_moving"
        )

    assert run_and_collect_sessions(
        make_telemetry_message(1, 0, 0),
        make_telemetry_message(2, 1_500, 1_200, speed=20),
    ) == [
        (at(0), at(0), 1, True),
        (at(1_200), at(1_200), 1, False),
    ]
    assert run_and_collect_sessions(
        make_telemetry_message(3, 1_500, 600), make_telemetry_message(4, 9_000, 9_000)
    ) == [
        (at(0), at(1_200), 3, False),
        (at(9_000), at(9_000), 1, True),
    ]


def test_zone_state_survives_inactivity_and_late_event_updates_exit_time(
    feed, zone_file, tmp_path
):
    def run_and_collect_alerts(*messages):
        alerts_df = feed(
            jobs.watch_geofences,
            list(messages),
            zones=zone_file,
            output=str(tmp_path / "t"),
        )
        return collect_sorted_rows(alerts_df, "event_ts", "transition")

    run_and_collect_alerts(
        make_gps_message(1, 0, 0, lat=1), make_gps_message(2, 50_000, 50_000, lat=2)
    )
    assert run_and_collect_alerts(make_gps_message(3, 90_000, 90_000)) == [
        (at(0), "enter"),
        (at(90_000), "exit"),
    ]
    assert run_and_collect_alerts(make_gps_message(4, 90_100, 89_500)) == [
        (at(0), "enter"),
        (at(89_500), "exit"),
    ]


def test_late_fuel_files_insert_update_and_retract_alerts(spark, tmp_path):
    registry = [(vin, "Van", 2020, None, date(2024, 3, 1)) for vin in "AB"]
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_registry=registry,
        vehicle_models=[("Van", "Diesel", 10)],
    )

    def run_and_collect_alerts(partition_day, *fills):
        header = "transaction_id,vin,fuel_liters,odometer_reading,timestamp"
        lines = (
            f"{txn_id},{txn_id[0]},{liters},{km},2024-{fill_day} 08:00:00"
            for txn_id, liters, km, fill_day in fills
        )
        write_file(
            tmp_path
            / "raw"
            / "fuel_transactions"
            / f"dt=2024-{partition_day}"
            / "fuel.csv",
            header,
            *lines,
        )
        alerts_df = watch_fuel(
            spark,
            str(tmp_path),
            data_dir,
            str(tmp_path / "alerts"),
            str(tmp_path / "checkpoint"),
            trigger=CATCH_UP,
        )
        return collect_sorted_rows(alerts_df, "transaction_id", "kmpl")

    initial_fills = (
        ("A1", 10, 100, "01-20"),
        ("A3", 10, 150, "03-01"),
        ("B1", 10, 0, "01-20"),
        ("B3", 10, 80, "02-20"),
    )
    assert run_and_collect_alerts("03-01", *initial_fills) == [("A3", 5.0), ("B3", 8.0)]
    with stopped_at(type(spark.range(0)), "unpersist"):
        run_and_collect_alerts(
            "03-02", ("A2", 10, 40, "02-01"), ("B2", 10, 20, "02-10")
        )
    assert run_and_collect_alerts("03-03", ("B3", 10, 80, "02-20")) == [
        ("B2", 2.0),
        ("B3", 6.0),
    ]


def test_fuel_alerts_update_when_daily_partition_is_overwritten(spark, tmp_path):
    registry = [("A", "Van", 2020, None, date(2024, 1, 1))]
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_registry=registry,
        vehicle_models=[("Van", "Diesel", 10)],
    )
    root = str(tmp_path)
    output = tmp_path / "alerts"
    checkpoint = tmp_path / "checkpoint"

    def write_fuel_partition(month, *fill_volumes):
        fills = [
            (
                str(month),
                "A",
                volume,
                100 * month,
                datetime(2024, month, 1, tzinfo=UTC),
                None,
            )
            for volume in fill_volumes
        ]
        landing.land_partition(
            table("fuel_transactions", fills), root, landing.FUEL, date(2024, month, 1)
        )

    def run_and_collect_alerts():
        alerts_df = watch_fuel(
            spark, root, data_dir, str(output), str(checkpoint), trigger=CATCH_UP
        )
        return collect_sorted_rows(alerts_df, "transaction_id", "kmpl")

    for month, liters in enumerate([10, 50, 20, 25], 1):
        write_fuel_partition(month, liters)
    assert run_and_collect_alerts() == [("2", 2.0), ("3", 5.0), ("4", 4.0)]
    # This deliberately corrupt file fails the test if an unaffected month partition is read again.
    write_file(
        checkpoint / "fills-by-month" / "fill_month=2024-04-01" / "junk.parquet", "junk"
    )
    write_fuel_partition(2, 10)
    assert run_and_collect_alerts() == [("3", 5.0), ("4", 4.0)]
    write_fuel_partition(2)
    assert run_and_collect_alerts() == [("4", 4.0)]
    assert len(list(output.glob("fill_month=2024-04-01/*.parquet"))) == 1


def test_fuel_alerts_update_when_file_is_overwritten_or_deleted(
    spark, tmp_path, monkeypatch
):
    registry = [("A", "Van", 2020, None, date(2024, 1, 1))]
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_registry=registry,
        vehicle_models=[("Van", "Diesel", 10)],
    )
    output = str(tmp_path / "alerts")
    fuel_dir = tmp_path / "raw" / "fuel_transactions"

    def write_fuel_file(day, liters):
        csv_row = f"T{day},A,{liters},{100 * day},2024-01-0{day} 08:00:00"
        write_file(
            fuel_dir / f"dt=2024-01-0{day}" / "fuel.csv",
            ",".join(landing.FILE_SCHEMAS[landing.FUEL].names),
            csv_row,
        )

    def run_fuel_job(trigger=CATCH_UP):
        return watch_fuel(
            spark,
            str(tmp_path),
            data_dir,
            output,
            str(tmp_path / "checkpoint"),
            trigger=trigger,
        )

    write_fuel_file(1, 10)
    write_fuel_file(2, 50)
    assert collect_sorted_rows(run_fuel_job(), "kmpl") == [(2.0,)]
    write_fuel_file(2, 20)
    assert collect_sorted_rows(run_fuel_job(), "kmpl") == [(5.0,)]

    def delete_file_then_terminate(query, timeout):
        query.processAllAvailable()
        already_deleted = not (
            first_file := fuel_dir / "dt=2024-01-01" / "fuel.csv"
        ).exists()
        first_file.unlink(missing_ok=True)
        return already_deleted

    monkeypatch.setattr(
        "pyspark.sql.streaming.StreamingQuery.awaitTermination",
        delete_file_then_terminate,
    )
    assert run_fuel_job("0 seconds").isEmpty()


def test_fuel_alerts_across_batches_match_outlier_report(spark, rough_dir, tmp_path):
    fills_pdf = pq.read_table(table_path(rough_dir, "fuel_transactions")).to_pandas()
    fills_pdf = fills_pdf.rename(columns={"fill_time": "timestamp"})
    # Synthetic fill from a card reader with an unset clock. It is the vehicle's only fill, so it raises no alert.
    unset_clock_lines = (
        "transaction_id,vin,fuel_liters,odometer_reading,timestamp",
        "T,lone,1,1,0001-01-01 00:00:00",
    )
    write_file(
        tmp_path / "raw" / "fuel_transactions" / "dt=2024-09-01" / "fuel.csv",
        *unset_clock_lines,
    )
    for month, month_pdf in fills_pdf.groupby(
        fills_pdf["dt"].map(lambda day: day.replace(day=1))
    ):
        write_file(
            tmp_path / "raw" / "fuel_transactions" / f"dt={month}" / "fuel.csv",
            month_pdf.drop(columns="dt").to_csv(index=False),
        )
    paths = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    alerts_df = watch_fuel(
        spark, str(tmp_path), rough_dir, *paths, files_per_batch=1, trigger=CATCH_UP
    )
    assert_matches_sql(alerts_df, "fuel_alerts", rough_dir)


def test_ping_stream_can_be_published_and_consumed(spark, rough_dir, tmp_path):
    archive_path = table_path(rough_dir, "gps_pings")
    topic_path = str(tmp_path / "topic")
    stream_df = spark.readStream.schema(TABLE_SCHEMAS["gps_pings"]).parquet(
        archive_path
    )
    query = publish_events(
        stream_df, Target(topic_path), "telemetry", str(tmp_path / "published")
    )
    query.processAllAvailable()
    query.stop()
    target = Target(str(tmp_path / "seen"))
    checkpoint = str(tmp_path / "consumed")
    consumed_df = jobs.telemetry_monitor(
        spark,
        Source(topic_path),
        checkpoint,
        target,
        start="earliest",
        trigger=CATCH_UP,
    )
    assert consumed_df.where("vin IS NOT NULL").count() == len(
        pq.read_table(Path(archive_path))["vehicle_id"].drop_null()
    )


def test_kafka_options_include_subscription_and_starting_offsets():
    # The broker address is a placeholder and is never contacted.
    source = Source(
        format="kafka", options={"kafka.bootstrap.servers": "broker.invalid:9092"}
    )
    assert reader_options(source, ("gps", "telemetry"), "latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "gps,telemetry",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="earliest"):
        reader_options(source, ("gps",), "yesterday")


def test_message_ids_are_unique_across_partitions():
    ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = create_df(
        ddl, [(b"V", b"{}", "gps", partition, 5, at(0)) for partition in (0, 1)]
    )
    assert collect_sorted_rows(
        as_messages(records_df), "message_id", "message_key"
    ) == [(5, "V"), (2**48 + 5, "V")]


def test_write_batch_appends_to_connector_target(spark):
    assert (
        write_batch(
            spark.range(3),
            Target(format="noop", options={"table": "fleet.facts"}),
            0,
            ["id"],
        )
        == 3
    )
