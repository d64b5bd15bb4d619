"""Tests for table maintenance: change logs, retention, backfills, the audit trail and odometer repair."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from roadledger.jobs.assignments import build_history_revisions, history_as_known
from roadledger.jobs.fuel import build_repaired_odometers
from roadledger.jobs.missed_days import land_missed_days
from roadledger.jobs.retention import expire_pings, file_pings_by_day
from roadledger.plans.assignments.history import asset_history
from roadledger.plans.fuel.odometers import repair_odometers
from roadledger.sources import changes, files, landing
from roadledger.sources.changes import ChangeLog, current_rows
from roadledger.sources.tables import read_table, table_path
from roadledger.sources.targets import Target
from tests.building import at, create_df, collect_sorted_rows, write_tables
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at

DAY = 86_400
READING_SCHEMA = "vin string, fill_time timestamp, odometer_reading double"
KEYED_SCHEMA = "k string, v int, part int"


def dec(day):
    return date(2024, 12, 1) + timedelta(day - 1)


def test_change_log_writes_only_changes_and_expires_old_rows(
    spark, tmp_path, monkeypatch
):
    initial_df = create_df(
        KEYED_SCHEMA, [("a", 1, 1), (None, 1, 1), ("b", None, 1), ("c", 1, 2)]
    )
    log = ChangeLog.open(spark, str(tmp_path), initial_df.schema, "part", "k")
    log.add(initial_df, 0)
    for _ in range(2):
        log.revise(
            log.read(["1"], before=1),
            create_df(KEYED_SCHEMA, [("a", 1, 1), (None, 2, 1)]),
            1,
        )
    expected = [(None, 2, 1), ("a", 1, 1), ("c", 1, 2)]
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(current_rows(spark, str(tmp_path)))
        == expected
    )
    assert set(
        collect_sorted_rows(log.table.read().filter("version = 1"), "k", "is_removed")
    ) == {(None, False), ("b", True)}

    monkeypatch.setattr(changes, "SPARE_FILES", 2)
    log.compact(["1", "2"], before=2)
    assert collect_sorted_rows(log.table.read(), "k", "v", "part") == expected
    log.expire(idle_seconds=DAY)
    assert collect_sorted_rows(log.read()) == expected
    log.expire(idle_seconds=-DAY, spare=["2"])
    assert collect_sorted_rows(log.table.read(), "k") == [("c",)]


@pytest.mark.parametrize(
    "marker", [2, 4, 5], ids=["after summarising", "while removing", "after removing"]
)
def test_retention_counts_each_ping_once_after_interruption(spark, tmp_path, marker):
    readings = [
        ("A", 0, 0, 9, 10),
        ("A", 0, 0, 9, 10),
        ("A", 10, 10, 9, 111),
        ("A", 20, 20, 1, None),
    ]
    readings += [
        ("A", 30, 2 * DAY - 1, 9, 40),
        ("A", 40, DAY, 9, -1),
        ("A", 50, 2 * DAY, 9, 0),
    ]
    readings += [(None, None, 0, 9, None)]
    rows = [
        (
            ping_id,
            None,
            vin,
            None,
            lat,
            1,
            speed,
            None if sent is None else at(sent),
            at(received),
        )
        for ping_id, (vin, sent, received, lat, speed) in enumerate(readings)
    ]
    data_dir = write_tables(
        tmp_path / "data", gps_pings=rows, restricted_zones=[(0, "yard", 1, 2, 1, 2)]
    )
    paths = (
        str(tmp_path / "archive"),
        str(tmp_path / "summaries"),
        table_path(data_dir, "restricted_zones"),
    )
    file_pings_by_day(spark, data_dir, paths[0])
    expire_pings(spark, *paths, dec(17))
    with stopped_at(files, "write_marker", call=marker):
        expire_pings(spark, *paths, dec(18))
    summary_df = expire_pings(spark, *paths, dec(18))
    assert collect_sorted_rows(summary_df) == [
        (None, None, 0, 1, None, None),
        ("A", at(0), 3, 4, 20, 40),
    ]
    assert collect_sorted_rows(spark.read.parquet(paths[0]), "ping_id") == [
        (2,),
        (3,),
        (6,),
    ]


def test_backfill_is_idempotent_and_writes_zone_file_to_expected_path(spark, tmp_path):
    registry = [
        ("A", "Van", 2020, None, dec(28)),
        ("B", None, 1, None, dec(30)),
        ("B", "Bus", 2, "Gas", dec(30)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_registry=[
            *registry,
            (None, None, None, None, dec(30)),
            ("C", None, None, None, dec(40)),
        ],
        vehicle_models=[("Van", "Diesel", 9)],
        trip_sheets=[(*[None] * 8, dec(31))],
        maintenance_schedules=[("A", dec(day), "Oil", dec(1)) for day in (31, 50)],
        restricted_zones=[(7, "late", 1, 2, 3, 4), (2, None, 1, 2, 3, None)],
    )
    root = tmp_path / "root"
    with stopped_at(landing, "land_header", call=2):
        land_missed_days(spark, data_dir, str(root), dec(32))
    snapshots = set(root.glob("raw/vehicle_registry/*/*.csv"))

    landed_df = land_missed_days(spark, data_dir, str(root), dec(32), with_zones=True)
    assert collect_sorted_rows(landed_df) == [
        (dec(29), "A", "Van", 2020, "Diesel"),
        (dec(32), "B", "Bus", 2, "Gas"),
    ]
    assert set(root.glob("raw/vehicle_registry/*/*.csv")) == snapshots
    assert landing.list_landed_days(spark, str(root), landing.FUEL) == [
        dec(29),
        dec(32),
    ]
    assert landing.read_landed(spark, str(root), landing.FUEL).isEmpty()
    assert collect_sorted_rows(
        landing.read_landed(spark, str(root), landing.MAINTENANCE)
    ) == [("A", dec(50), "Oil", dec(32))]
    zones = json.loads(
        Path(root, "raw/restricted_zones/restricted_zones.json").read_text()
    )
    assert [zone["zone_name"] for zone in zones] == [None, "late"]


def test_backfill_ends_today_by_default_and_requires_registry(spark, tmp_path):
    today = datetime.now(UTC).date()
    assert land_missed_days(
        spark, write_tables(tmp_path / "empty"), str(tmp_path)
    ).isEmpty()
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_registry=[("A", None, None, None, today - timedelta(1))],
    )
    assert collect_sorted_rows(land_missed_days(spark, data_dir, str(tmp_path)), "dt")[
        0
    ] == (today,)


def test_audit_trail_classifies_each_revision(spark, tmp_path):
    rows = [
        (1, 1, "a", 5),
        (5, 9, "b", 5),
        (6, 4, "c", 5),
        (7, 1, "loser", 5),
        (8, 1, "z", 6),
        (8, 2, "d", None),
    ]
    assignments = [
        ("A", driver, rate, str(dec(start_day)), dec(load_day))
        for load_day, start_day, driver, rate in rows
    ]
    audit_df = build_history_revisions(
        spark, write_tables(tmp_path, vehicle_assignments=assignments * 2)
    )
    assert collect_sorted_rows(
        audit_df.filter(audit_df.start_date == dec(1)),
        "known_from",
        "known_to",
        "end_date",
        "revision",
    ) == [
        (dec(1), dec(5), None, "inserted"),
        (dec(5), dec(6), dec(9), "closed"),
        (dec(6), dec(8), dec(4), "shortened"),
        (dec(8), None, dec(2), "overruled"),
    ]


def test_audit_trail_reconstructs_history_as_of_past_date(spark, rough_dir, tmp_path):
    audit_target = Target(str(tmp_path))
    as_of_date = date(2024, 11, 12)
    build_history_revisions(spark, rough_dir, audit_target)
    assignments_df = read_table(spark, rough_dir, "vehicle_assignments")
    assert_same_rows(
        history_as_known(spark, audit_target, as_of_date),
        asset_history(assignments_df.filter(assignments_df.dt <= as_of_date)),
    )


@pytest.mark.parametrize("block_readings", [1_000, 4])
def test_trusted_readings_match_brute_force_best_chain(block_readings):
    def find_best_chain(readings):
        def is_valid_chain(chain):
            return all(
                0 <= curr[1] - prev[1] <= 2_000 * (curr[0] // DAY - prev[0] // DAY + 1)
                for prev, curr in pairwise(chain)
            )

        chains = filter(
            is_valid_chain,
            (
                chain
                for size in range(len(readings))
                for chain in combinations(readings, size + 1)
            ),
        )
        return min(
            chains, key=lambda chain: (-len(chain), chain[-1][1], -chain[0][1], chain)
        )

    randrange = random.Random(3).randrange
    readings_by_vin = {
        str(n): sorted(
            {
                (randrange(12) * DAY // 2, randrange(9) * 1_000)
                for _ in range(1 + n % 12)
            }
        )
        for n in range(150)
    }
    rows = [
        (vin, at(second), km)
        for vin, readings in readings_by_vin.items()
        for second, km in readings
    ]
    repaired_df = repair_odometers(
        create_df(READING_SCHEMA, rows), block_readings=block_readings
    )
    expected = sorted(
        (vin, at(second), km)
        for vin, readings in readings_by_vin.items()
        for second, km in find_best_chain(readings)
    )
    assert (
        collect_sorted_rows(
            repaired_df.filter("is_trusted"), "vin", "fill_time", "repaired_km"
        )
        == expected
    )


def compute_reference_best_chain(readings):
    """Return the same chain as a brute-force search, using dynamic programming over each starting reading."""
    best_chains = []
    for time, km in reversed(readings):
        valid_tails = (
            tail
            for tail in best_chains
            if 0 <= tail[0][1] - km <= 2_000 * (tail[0][0] // DAY - time // DAY + 1)
        )
        best_chains.append(
            [
                (time, km),
                *min(
                    valid_tails,
                    key=lambda tail: (-len(tail), tail[-1][1], tail[0]),
                    default=[],
                ),
            ]
        )
    return min(
        best_chains,
        key=lambda chain: (-len(chain), chain[-1][1], -chain[0][1], chain[0]),
    )


def test_splitting_high_volume_vehicles_into_blocks_preserves_repairs():
    randrange = random.Random(5).randrange
    readings_by_vin = {
        "mistyped": {
            (n * 900, n * 30.1 * (10 if randrange(20) == 0 else 1))
            for n in range(1_500)
        },
        "tied": {
            (randrange(200) * DAY // 40, randrange(30) * 1_000 + 0.1)
            for _ in range(1_500)
        },
        "a block of nonsense": {
            (n * 60, 1e6 - n if 500 < n < 1_300 else float(n)) for n in range(1_400)
        },
        "quiet": {(n * DAY, n * 100.0) for n in range(5)},
    }
    readings_df = create_df(
        READING_SCHEMA,
        [
            (vin, at(second), km)
            for vin, readings in readings_by_vin.items()
            for second, km in readings
        ]
        * 2,
    )
    baseline_df = repair_odometers(readings_df)
    expected = [
        (vin, at(time), km)
        for vin in sorted(readings_by_vin)
        for time, km in compute_reference_best_chain(sorted(readings_by_vin[vin]))
    ]
    assert (
        collect_sorted_rows(
            baseline_df.filter("is_trusted"), "vin", "fill_time", "repaired_km"
        )
        == expected
    )
    assert_same_rows(repair_odometers(readings_df, block_readings=600), baseline_df)


def test_mistyped_odometers_are_interpolated_between_trusted_readings(spark, tmp_path):
    readings = [
        (-DAY, 90_000),
        (0, 100),
        (DAY / 2, 99_000),
        (2 * DAY, 500),
        (2 * DAY, 500),
        (4 * DAY, 5),
        (0, None),
    ]
    transactions = [("T", "A", 1, km, at(second), dec(20)) for second, km in readings]
    data_dir = write_tables(
        tmp_path,
        fuel_transactions=transactions,
        fuel_receipts=[("A", dec(19), 1, 1, 600)],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(build_repaired_odometers(spark, data_dir))
    ] == [
        (90_000, False, None),
        (100, True, 100),
        (99_000, False, 200),
        (500, True, 500),
        (600, True, 600),
        (5, False, None),
    ]
