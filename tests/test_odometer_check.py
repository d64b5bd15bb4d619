"""Tests for the GPS odometer check: skewed keys, dirty data and I/O volume. All fleet data is synthetic."""

import pytest

from roadledger.operators import slices
from roadledger.operators.sequences import runs
from roadledger.plans.fuel import audits
from roadledger.plans.fuel.reports import fuel_efficiency, gps_odometer_check
from roadledger.plans.tracks.reports import track_steps
from tests.building import at, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.counting import counted_work

VEHICLES, SECONDS = 50, 36_000
FILL_SECONDS = (-1, 600, SECONDS)


def write_fleet_tables(data_dir, pings=(), fills=()):
    """Write a baseline fleet plus extra pings (vin, second) and fills (id, vin, odometer, second)."""
    pings = [*pings, *((f"V{v}", 60 * n) for v in range(VEHICLES) for n in range(40))]
    fills = [
        *fills,
        *((f"T{t}", f"V{v}", t + 1, t) for v in range(VEHICLES) for t in FILL_SECONDS),
    ]

    def to_ts(second):
        return None if second is None else at(second)

    ping_rows = [
        (n, "position", vin, "D", 1 + (t or 0) / 1e4, 1, 40, to_ts(t), at(0))
        for n, (vin, t) in enumerate(pings)
    ]
    fuel_rows = [
        (txn_id, vin, 5, km, to_ts(t), at(0).date()) for txn_id, vin, km, t in fills
    ]
    return write_tables(data_dir, gps_pings=ping_rows, fuel_transactions=fuel_rows)


def test_track_steps_are_not_materialized_or_rescanned(spark, tmp_path):
    data_dir = write_fleet_tables(tmp_path)
    ping_count = 40 * VEHICLES
    fill_count = 3 * VEHICLES
    with counted_work(spark) as metrics:
        assert_matches_sql(
            gps_odometer_check(spark, data_dir), "gps_odometer_check", data_dir
        )
    assert metrics["rows_written"] == VEHICLES
    assert (
        ping_count < metrics["rows_read"] <= 2 * ping_count + 3 * fill_count + VEHICLES
    )


@pytest.mark.parametrize(
    "ping_seconds, fill_seconds",
    [
        (range(0, SECONDS, 60), FILL_SECONDS),
        (range(0, 3_000, 60), range(0, 200 * SECONDS, 2_400)),
        (range(0, SECONDS, 300), range(0, 120 * 1_800, 1_800)),
        (range(900), FILL_SECONDS),
        (range(0, 3_000, 60), range(900)),
    ],
    ids=[
        "many pings",
        "many fills",
        "many of both together",
        "a burst of pings",
        "a burst of fills",
    ],
)
def test_hot_vehicle_key_is_sliced(
    spark, settings, monkeypatch, tmp_path, ping_seconds, fill_seconds
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(slices, "GROUPS_PER_TASK", 2)
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 200)
    group_sizes = []

    def runs_spy(df, ordering, *args, **kwargs):
        group_sizes.extend(
            size
            for (size,) in collect_sorted_rows(
                df.groupBy(*ordering.parts(df)).count(), "count"
            )
        )
        return runs(df, ordering, *args, **kwargs)

    monkeypatch.setattr(audits, "runs", runs_spy)
    data_dir = write_fleet_tables(
        tmp_path,
        [("busy", t) for t in ping_seconds],
        [("T", "busy", t + 1, t) for t in fill_seconds],
    )
    assert_matches_sql(
        gps_odometer_check(spark, data_dir), "gps_odometer_check", data_dir
    )
    assert max(group_sizes) <= 200


def test_nulls_duplicates_and_tied_fills_give_same_result_with_and_without_key_sizes(
    spark, tmp_path
):
    pings = [
        (vin, second)
        for vin in ("odd", "never filled", None)
        for second in (None, *range(0, 600, 60))
    ]
    readings = [
        ("A", 10, 0),
        ("B", 30, 120),
        (None, 20, 120),
        ("C", None, 240),
        ("C", 50, 360),
        ("D", 55, 480),
    ]
    fills = [
        (txn_id, vin, km, t)
        for vin in ("odd", "untracked", None)
        for txn_id, km, t in (*readings, ("E", 1, None))
    ]
    data_dir = write_fleet_tables(tmp_path, 2 * pings, 2 * fills)
    result_df = gps_odometer_check(spark, data_dir)
    assert_matches_sql(result_df, "gps_odometer_check", data_dir)
    assert collect_sorted_rows(
        result_df.filter("vin NOT LIKE 'V%'"), "vin", "tracked_intervals", "odometer_km"
    ) == [("odd", 2, 15)]
    assert_same_rows(
        audits.gps_odometer_check(
            fuel_efficiency(spark, data_dir), track_steps(spark, data_dir)
        ),
        result_df,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert gps_odometer_check(spark, write_tables(tmp_path)).isEmpty()
