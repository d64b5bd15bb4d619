"""Tests for the daily job: landed files, idempotent reruns and recovery from interruptions."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from roadledger.jobs.daily import (
    catch_up_state,
    daily_landing,
    rebuild_state,
    get_state_snapshots,
)
from roadledger.sources import files
from roadledger.sources.zone_files import read_zones
from tests.building import collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql
from tests.stopping import stopped_at

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))
MIDNIGHT = 1_735_776_000


def make_trip_sheet(day, number, vin, driver, km):
    fill_time = datetime(2025, 1, day.day, 8, 0, 0, 900_000, UTC)
    return f"T{number}", vin, driver, 200.125, "North", km, 10.005, fill_time, day


TABLES = {
    "vehicle_state": [
        ("V1", "D1", 100, "South", 5, 12_345_678.04),
        ("idle", None, None, None, None, 0.25),
    ],
    "vehicle_registry": [("V1", "Van", 2020, None, date(2024, 12, 31))],
    "vehicle_models": [("Van", "Diesel", 9)],
    "restricted_zones": [(7, "yard", 1, 2, 3, 4)],
    "maintenance_schedules": [
        ("V1", date(2025, 6, 1), 'Oil, "full"', FIRST),
        ("V1", date(2024, 6, 1), "Oil", FIRST),
    ],
    "trip_sheets": [
        make_trip_sheet(FIRST, 1, "V1", "D1", 0.15),
        make_trip_sheet(SECOND, 2, "V1", "D2", -5),
        make_trip_sheet(SECOND, 3, "new", "D3", 7),
        make_trip_sheet(THIRD, 4, "V1", "D2", 1),
    ],
}


def read_landed_lines(root):
    """Return the sorted CSV lines for each date partition."""
    return {
        f"{partition_dir.parent.name}/{partition_dir.name}": sorted(
            line
            for f in partition_dir.glob("*.csv")
            for line in f.read_text().splitlines()
        )
        for partition_dir in Path(root).glob("raw/*/dt=*")
    }


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("inputs"), **TABLES)


@pytest.fixture(scope="module")
def caught_up(spark, inputs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("root"))
    daily_landing(spark, inputs, root, with_zones=True)
    return root


def test_landed_files_have_expected_schema_and_rounding(spark, caught_up):
    lines = read_landed_lines(caught_up)
    assert len(lines) == 3 + 3 + 1 + 1
    assert lines["vehicle_registry/dt=2025-01-03"] == [
        "V1,Van,2020,Diesel",
        "vin,model,mfg_year,fuel_type",
    ]
    assert lines["maintenance_schedules/dt=2025-01-01"] == [
        'V1,2025-06-01,"Oil, ""full"""',
        "vin,service_date,service_type",
    ]
    assert lines["fuel_transactions/dt=2025-01-02"] == [
        "T2,V1,10.01,12345678.2,2025-01-02 08:00:00",
        "T3,new,10.01,7.0,2025-01-02 08:00:00",
        "transaction_id,vin,fuel_liters,odometer_reading,timestamp",
    ]
    assert lines["vehicle_assignment/dt=2025-01-02"] == [
        f"V1,D1,5,{MIDNIGHT},100.00,South",
        f"V1,D2,{MIDNIGHT},,200.13,North",
        "vin,driver_id,start_timestamp,end_timestamp,daily_rate,region",
    ]
    zones = read_zones(spark, f"{caught_up}/raw/restricted_zones/restricted_zones.json")
    assert collect_sorted_rows(zones) == [(0, "yard", 1, 2, 3, 4)]


def test_writes_state_snapshot_per_run_date(spark, caught_up):
    snapshots = get_state_snapshots(spark, caught_up)
    assert [
        collect_sorted_rows(snapshots.read(day), "vin", "driver_id", "odometer_km")
        for day in (FIRST, SECOND)
    ] == [
        [("V1", "D1", 12_345_678.2), ("idle", None, 0.25)],
        [("V1", "D2", 12_345_678.2), ("idle", None, 0.25), ("new", "D3", 7.0)],
    ]


@pytest.mark.parametrize(
    ("marker", "saved"),
    [(2, FIRST), (4, SECOND)],
    ids=["between manifests", "between states"],
)
def test_interrupted_and_repeated_runs_match_single_catch_up(
    spark, inputs, caught_up, tmp_path, marker, saved
):
    root = str(tmp_path)
    daily_landing(spark, inputs, root, FIRST)
    with stopped_at(files, "write_marker", call=marker):
        daily_landing(spark, inputs, root)
    assert get_state_snapshots(spark, root).latest_day() == saved
    daily_landing(spark, inputs, root, SECOND)

    assert_matches_sql(daily_landing(spark, inputs, root), "daily_run_manifest", inputs)
    assert read_landed_lines(root) == read_landed_lines(caught_up)
    assert_matches_sql(catch_up_state(spark, inputs, root), "advanced_state", inputs)


def test_lands_missing_dates_even_if_state_snapshot_exists(
    spark, inputs, caught_up, tmp_path
):
    catch_up_state(spark, inputs, str(tmp_path))
    assert_matches_sql(
        daily_landing(spark, inputs, str(tmp_path)), "daily_run_manifest", inputs
    )
    assert read_landed_lines(tmp_path) == read_landed_lines(caught_up)
    assert_matches_sql(
        catch_up_state(spark, inputs, str(tmp_path)), "advanced_state", inputs
    )


def test_run_for_today_lands_registry_without_trip_sheets(spark, inputs, caught_up):
    start_date = datetime.now(UTC).date()
    landed = collect_sorted_rows(
        daily_landing(spark, inputs, caught_up, dry_run=True, today=True).filter(
            "landed"
        )
    )
    assert [row[1:3] for row in landed] == [
        ("fuel_transactions", 0),
        ("vehicle_registry", 1),
    ]
    assert landed[0][0] >= start_date


def test_corrected_rerun_overwrites_partitions_even_with_empty_data(
    spark, inputs, tmp_path
):
    root = str(tmp_path / "root")
    manifest = daily_landing(spark, inputs, root, SECOND, force_maintenance=True)
    assert (SECOND, "maintenance_schedules", 1, True) in collect_sorted_rows(manifest)
    assert (SECOND, "maintenance_schedules", 1, True) in collect_sorted_rows(
        daily_landing(spark, inputs, root, dry_run=True)
    )

    corrected_dir = write_tables(
        tmp_path / "data", **{**TABLES, "trip_sheets": TABLES["trip_sheets"][:1]}
    )
    assert collect_sorted_rows(
        daily_landing(spark, corrected_dir, root, SECOND),
        "asset",
        "row_count",
        "landed",
    ) == [
        ("fuel_transactions", 0, True),
        ("maintenance_schedules", 0, False),
        ("vehicle_assignment", 0, False),
        ("vehicle_registry", 1, True),
    ]
    assert len(read_landed_lines(root)["vehicle_assignment/dt=2025-01-02"]) == 1


def test_dry_run_returns_manifest_without_writing(spark, inputs, tmp_path):
    assert_matches_sql(
        daily_landing(spark, inputs, str(tmp_path), dry_run=True),
        "daily_run_manifest",
        inputs,
    )
    assert not list(tmp_path.iterdir())


def test_rebuilds_state_from_landed_files_as_of_date(spark, caught_up, tmp_path):
    (tmp_path / "raw").symlink_to(Path(caught_up, "raw"))
    assert collect_sorted_rows(rebuild_state(spark, str(tmp_path), SECOND)) == [
        ("V1", "D2", 200.13, "North", MIDNIGHT, 12_345_678.2),
        ("new", None, None, None, None, 7.0),
    ]
    assert get_state_snapshots(spark, str(tmp_path)).latest_day() == SECOND
