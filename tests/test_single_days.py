"""Tests for running the archive jobs on selected days without modifying other date partitions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from roadledger.functions.times import DAY, on_days
from roadledger.jobs.events import clean_tracks
from roadledger.jobs.fleet import build_daily_summary
from roadledger.jobs.safety import (
    backfill_violations,
    compact_violations,
    count_zone_vehicles,
)
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.targets import Target
from tests.building import at, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.stopping import stopped_at

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 12, day) for day in (16, 17, 18))

# (second, latitude, speed) for a trip spanning midnight, a duplicate ping, and one more ping a day later.
READINGS = [
    (DAY - 300, 1.0, 120),
    (DAY, 1.01, 115),
    (DAY, 1.01, 115),
    (DAY + 60, 1.02, 50),
    (2 * DAY, 1.03, 130),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    rows = [
        (n, None, "V", "D", lat, 1, speed, at(second), at(second))
        for n, (second, lat, speed) in enumerate(READINGS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("days"),
        gps_pings=rows,
        restricted_zones=[(0, "far", 1.025, 2, 0, 2)],
    )


@pytest.fixture
def backfill(spark, inputs, tmp_path):
    input_paths = table_path(inputs, "gps_pings"), table_path(
        inputs, "restricted_zones"
    )
    return lambda **options: backfill_violations(
        spark, *input_paths, Target(str(tmp_path)), **options
    )


def test_day_filter_is_pushed_down_to_scan(spark, inputs):
    filtered_df = read_table(spark, inputs, "gps_pings").filter(
        on_days("event_ts", [TUESDAY])
    )
    assert collect_sorted_rows(filtered_df, "ping_id") == [(1,), (2,), (3,)]
    assert "GreaterThanOrEqual(event_ts" in get_physical_plan(filtered_df)


def test_backfill_overwrites_selected_days_even_when_result_is_empty(backfill):
    backfill()
    assert collect_sorted_rows(backfill(days=[TUESDAY], limit=200), "ping_id") == [
        (0,),
        (4,),
    ]


def test_compaction_processes_only_selected_days(spark, backfill, tmp_path):
    backfill()
    backfill(append=True)
    assert collect_sorted_rows(compact_violations(spark, str(tmp_path), [TUESDAY])) == [
        (TUESDAY, 4, 1, 3)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "ping_id") == [
        (0,),
        (0,),
        (1,),
        (4,),
        (4,),
    ]


def test_compaction_rerun_preserves_facts_appended_after_interruption(
    spark, backfill, tmp_path
):
    backfill()
    with stopped_at(PartitionedTable, "_overwrite"):
        compact_violations(spark, str(tmp_path))
    backfill(days=[TUESDAY], limit=0, append=True)
    compact_violations(spark, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "ping_id") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]


def test_incremental_summary_includes_step_spanning_midnight(spark, inputs, tmp_path):
    target = Target(str(tmp_path))
    assert collect_sorted_rows(
        build_daily_summary(spark, inputs, target, [TUESDAY]), "event_date"
    ) == [(TUESDAY,)]
    assert_matches_sql(
        build_daily_summary(spark, inputs, target, [MONDAY, WEDNESDAY]),
        "vehicle_daily_summary",
        inputs,
    )


def test_incremental_track_cleaning_matches_full_run(spark, inputs, tmp_path):
    targets = [Target(str(tmp_path / name)) for name in ("tracks", "quarantine")]
    for days in ([TUESDAY], [MONDAY, TUESDAY], [WEDNESDAY]):
        clean_tracks(spark, inputs, *targets, days=days)
    valid_df, rejected_df = (spark.read.parquet(target.path) for target in targets)
    assert_matches_sql(
        valid_df.union(rejected_df).select("ping_id", "vin", "event_ts", "verdict"),
        "ping_verdicts",
        inputs,
    )


def test_incremental_zone_sketches_match_full_run(spark, small_dir, tmp_path):
    count_zone_vehicles(spark, small_dir, Target(str(tmp_path)), [MONDAY])
    incremental_df = count_zone_vehicles(
        spark, small_dir, Target(str(tmp_path)), [TUESDAY]
    )
    assert not incremental_df.isEmpty()
    assert_same_rows(
        incremental_df,
        count_zone_vehicles(spark, small_dir).filter(
            col("event_date").isin(MONDAY, TUESDAY)
        ),
    )
