"""Test reports against hand-calculated results on small inputs, covering nulls, ties and boundary cases."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pytest import approx

from roadledger.jobs.fleet import build_vehicle_dimension
from roadledger.plans.assignments import reports as assignments
from roadledger.plans.events import reports as events
from roadledger.plans.fleet import reports as fleet
from roadledger.plans.fuel import reports as fuel
from roadledger.plans.safety import reports as safety
from roadledger.plans.tracks import reports as tracks
from tests.building import at, make_message, collect_sorted_rows, write_tables
from tests.comparing import get_physical_plan

HOUR, DAY = 3_600, 86_400
# The length of a hundredth of a degree of latitude.
STEP_KM = 1.1119492664
ZONES = [(5, "yard", 1, 2, 1, 2), (9, "yard", 2, 3, 1, 2), (1, "inverted", 3, 0, 1, 2)]


def dec(day):
    return date(2024, 12, 1) + timedelta(day - 1)


def dec_timestamp(day, hour=0):
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(day - 1, hours=hour)


def dec_epoch_seconds(day, hour=0):
    return int(dec_timestamp(day, hour).timestamp())


def make_assignment(vin, day, driver, rate):
    return vin, driver, rate, str(dec(day)), dec(day)


def make_history_row(vin, driver, start, end=None, rate=240, region="North"):
    return vin, driver, start, end, rate, region, dec(31)


def make_fuel_transaction(vin, day, km, liters=10, hour=0):
    return f"{vin} {day} {hour}", vin, liters, km, dec_timestamp(day, hour), dec(day)


def make_pings(*readings):
    """Build GPS ping rows from (vin, driver, seconds, latitude, speed) tuples."""
    return [
        (ping_id, None, vin, driver, lat, 1, kmph, at(seconds), at(seconds))
        for ping_id, (vin, driver, seconds, lat, kmph) in enumerate(readings)
    ]


VANS = {
    "vehicle_registry": [(vin, "Van", 2020, None, dec(1)) for vin in "AB"],
    "vehicle_models": [("Van", None, 10)],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report on the given tables and collects the selected columns as sorted rows."""
    return lambda report, columns, **tables: collect_sorted_rows(
        report(spark, write_tables(tmp_path, **tables)), *columns.split()
    )


def test_assignment_conflicts(run):
    rows = [
        make_assignment("A", 1, *candidate)
        for candidate in [("b", 5), ("B", 5), (None, 5), ("z", None), ("b", 5)]
    ]
    rows += [make_assignment("A", 2, "a", 1)] * 2 + [
        make_assignment("A", 3, None, None),
        ("A", "a", None, " 2024-12-03T08:00 ", dec(3)),
    ]
    rows += [
        make_assignment(None, 1, "a", 1),
        make_assignment(None, 1, "b", 1),
        ("A", "a", 1, "soon", dec(1)),
        ("A", "b", 1, "", dec(1)),
    ]
    rows += [make_assignment("B", 1, "z", 2), make_assignment("B", 1, "a", 1)]
    columns = "vin assignment_date claims winner_driver runner_up_driver is_tie"
    assert run(assignments.assignment_conflicts, columns, vehicle_assignments=rows) == [
        ("A", dec(1), 4, "B", "b", True),
        ("A", dec(3), 2, "a", None, True),
        ("B", dec(1), 2, "z", "a", False),
    ]


def test_driver_stints(run):
    versions = [
        (1, "a", 5),
        (2, "a", 7),
        (4, None, None),
        (5, None, None),
        (9, "a", 6),
        (9, "a", 6),
    ]
    rows = [make_assignment("A", *version) for version in versions] + [
        make_assignment(None, 1, "a", 1)
    ]
    columns = "start_date end_date driver_id versions min_rate max_rate"
    assert run(assignments.driver_stints, columns, vehicle_assignments=rows) == [
        (dec(1), dec(4), "a", 2, 5, 7),
        (dec(4), dec(9), None, 2, None, None),
        (dec(9), None, "a", 1, 6, 6),
    ]


def test_feed_continuity_audit(run):
    intervals = [(10, 20), (20, 29), (30, 41), (40, None), (50, 60), (55, 55)]
    rows = [make_history_row("A", "a", *interval) for interval in intervals] + [
        make_history_row("A", "a", 10),
        make_history_row("B", "b", 10),
        make_history_row(None, "c", 1, 2),
    ]
    assert run(
        assignments.feed_continuity_audit,
        "start_timestamp next_start fault",
        assignment_feed=rows,
    ) == [
        (20, 30, "gap"),
        (30, 40, "overlap"),
        (40, 50, "never_closed"),
        (50, None, "no_successor"),
    ]


def test_daily_roster(run):
    rows = [
        make_assignment("A", 29, "b", 5),
        make_assignment("A", 29, "a", 5),
        make_assignment("A", 31, None, None),
        make_assignment("A", 32, "c", 1),
    ]
    columns = "vin roster_date driver_id days_carried"
    roster = run(
        assignments.daily_roster,
        columns,
        vehicle_assignments=[*rows, make_assignment("B", -62, "old", 1)],
    )
    assert len(roster) == 3 + 92
    assert roster[:4] == [
        ("A", dec(29), "a", 0),
        ("A", dec(30), "a", 1),
        ("A", dec(31), None, 0),
        ("B", date(2024, 10, 1), "old", 2),
    ]


def test_driver_monthly_pay(run):
    rows = [
        make_assignment("A", 0, "a", 10),
        make_assignment("A", 0, "loser", 9),
        make_assignment("A", 3, None, 10),
    ]
    rows += [
        make_assignment("B", 2, "a", 0.5),
        make_assignment("B", 3, "a", None),
        make_assignment("B", 4, None, None),
    ]
    columns = (
        "driver_id month_start vehicle_days days_assigned vehicles pay unpriced_days"
    )
    assert run(assignments.driver_monthly_pay, columns, vehicle_assignments=rows) == [
        ("a", date(2024, 11, 1), 1, 1, 1, 10, 0),
        ("a", dec(1), 4, 3, 2, 20.5, 1),
    ]


def test_region_daily_cost(run):
    rows = [
        make_history_row("A", "a", dec_epoch_seconds(29, 18)),
        make_history_row(
            "A", "b", dec_epoch_seconds(30, 12), dec_epoch_seconds(31), region=None
        ),
    ]
    rows += [make_history_row("B", "c", dec_epoch_seconds(31) - 1, rate=None)] * 2
    columns = "cost_date region vehicles new_assignments driver_cost"
    assert run(assignments.region_daily_cost, columns, assignment_feed=rows) == [
        (dec(29), "North", 1, 1, 60),
        (dec(30), None, 1, 1, 120),
        (dec(30), "North", 2, 1, 120),
        (dec(31), "North", 1, 0, 0),
    ]


def test_history_reconciliation(run):
    file_rows = [
        make_assignment("A", 27, None, 240),
        make_assignment("A", 28, None, 1),
        make_assignment("A", 29, "a", 1),
    ]
    feed_rows = [
        make_history_row(
            "A", None, dec_epoch_seconds(25, 12), dec_epoch_seconds(30, 12)
        ),
        make_history_row(
            "B", "b", dec_epoch_seconds(30, 12) + 1, dec_epoch_seconds(31, 12)
        ),
    ]
    columns = (
        "vin feed_only_days agreed_days rate_diff_days driver_diff_days file_only_days"
    )
    actual = run(
        assignments.history_reconciliation,
        columns,
        vehicle_assignments=file_rows,
        assignment_feed=feed_rows,
    )
    assert actual == [("A", 2, 1, 1, 1, 2)]


def test_orphan_vins(run):
    registry = [
        (vin, None, None, None, dec(day))
        for day, vin in enumerate(["Ab", "AB", "É", None], 1)
    ]
    tables = {
        "gps_pings": make_pings(
            *((vin, None, 0, 1, 0) for vin in [" ab ", " ab ", "Ab", None])
        ),
        "fuel_transactions": [
            make_fuel_transaction("é", 1, 0),
            make_fuel_transaction("AB", 1, 0),
        ],
    }
    assert run(
        fleet.orphan_vins,
        "source_table vin row_count suggested_vin",
        vehicle_registry=registry,
        **tables,
    ) == [
        ("fuel_transactions", "é", 1, None),
        ("gps_pings", None, 1, None),
        ("gps_pings", " ab ", 2, "AB"),
    ]


def test_landing_manifest(run):
    tables = {
        "vehicle_registry": [(None, None, None, None, dec(30))] * 2,
        "assignment_feed": [make_history_row(None, None, None)],
    }
    tables |= {
        "fuel_transactions": [make_fuel_transaction("A", 31, 0)],
        "maintenance_schedules": [("A", None, None, dec(33))],
    }
    manifest = run(fleet.landing_manifest, "asset dt row_count is_missing", **tables)
    assert len(manifest) == 4 * 4
    assert [row for row in manifest if any(row[2:])] == [
        ("fuel_transactions", dec(31), 1, False),
        *(("fuel_transactions", dec(day), 0, True) for day in (32, 33)),
        ("maintenance_schedules", dec(32), 0, True),
        ("maintenance_schedules", dec(33), 1, False),
        ("vehicle_assignment", dec(31), 1, False),
        ("vehicle_registry", dec(30), 2, False),
        *(("vehicle_registry", dec(day), 0, True) for day in (31, 32, 33)),
    ]


def test_landing_delays(run):
    fills = [
        (*make_fuel_transaction("A", 1, 0, hour=23)[:-1], dec(load_day))
        for load_day in (1, 1, 1, 4)
    ] + [(None,) * 5 + (dec(1),)]
    tables = {
        "assignment_feed": [
            make_history_row("A", "a", dec_epoch_seconds(1), dec_epoch_seconds(30))
        ]
    }
    tables |= {"vehicle_assignments": [("A", "a", 1, "soon", dec(1))]}
    columns = "source_table days_late row_count share_landed"
    assert run(fleet.landing_delays, columns, fuel_transactions=fills, **tables) == [
        ("assignment_feed", 1, 1, 1),
        ("fuel_transactions", 0, 3, 0.75),
        ("fuel_transactions", 3, 1, 1),
    ]


def test_bootstrap_state(run):
    candidates = [
        (1, None, 99, "X"),
        (2, "b", 5, "X"),
        (2, "a", 5, None),
        (2, "a", 5, "Y"),
        (2, "A", None, "X"),
    ]
    trip_sheets = [
        (None, vin, *candidate, 1, 1, None, dec(day))
        for vin in ("A", "a", None)
        for day, *candidate in candidates
    ]
    trip_sheets += [(None, "a", "later", 99, "X", 1, 1, None, dec(3))]
    columns = "vin driver_id daily_rate region start_timestamp odometer_km is_new"
    assert run(
        fleet.bootstrap_state,
        columns,
        vehicle_state=[("A", *[None] * 5)],
        trip_sheets=trip_sheets * 2,
    ) == [
        ("A", None, None, None, None, None, False),
        ("a", "a", 5, "Y", dec_epoch_seconds(2), 0, True),
    ]


def test_state_drift_audit(run):
    state_rows = [
        (vin, driver, 1, None, 0, 100)
        for vin, driver in [("A", None), ("B", "b"), ("C", "c")]
    ]
    feed_rows = [
        make_history_row("A", None, 1),
        make_history_row("B", "B", 1),
        make_history_row("D", "d", 1),
        make_history_row("E", "e", 1, 2),
    ]
    fills = [
        make_fuel_transaction("A", 1, 100.04),
        make_fuel_transaction("B", 1, 999),
        make_fuel_transaction("B", 2, 100),
        make_fuel_transaction("B", 2, 100.06),
        make_fuel_transaction("B", 3, None),
    ]
    tables = {
        "vehicle_state": state_rows,
        "assignment_feed": feed_rows,
        "fuel_transactions": [*fills, make_fuel_transaction("F", 1, 5)],
    }
    assert run(
        fleet.state_drift_audit, "vin finding feed_driver fuel_odometer", **tables
    ) == [
        ("B", "driver", "B", 100.06),
        ("B", "odometer", "B", 100.06),
        ("D", "no_state", "d", None),
    ]


def test_current_state_includes_vehicles_without_driver_swaps(run):
    feed_rows = [
        make_history_row("A", "a", 1),
        make_history_row("B", "b", 1, 2),
        make_history_row("C", "c", 1, 2),
    ]
    fills = [
        make_fuel_transaction("B", 1, 7),
        make_fuel_transaction("D", 1, 9),
        make_fuel_transaction("D", 2, None),
        make_fuel_transaction("E", 1, None),
        make_fuel_transaction(None, 1, 1),
    ]
    actual = run(
        fleet.current_state,
        "vin driver_id odometer_km",
        assignment_feed=feed_rows,
        fuel_transactions=fills,
    )
    assert actual == [
        ("A", "a", None),
        ("B", None, 7),
        ("D", None, 9),
        ("E", None, None),
    ]


def test_maintenance_due(run):
    schedules = [
        ("A", 1, "x"),
        ("A", 5, "x"),
        ("A", 24, None),
        ("A", 24, "oil"),
        ("A", 24, "Tyres"),
        ("B", 9, "x"),
    ]
    fills = [
        make_fuel_transaction("A", 4, 1),
        make_fuel_transaction("A", 5, 100),
        make_fuel_transaction("A", 11, 999),
        make_fuel_transaction("B", 9, 5),
        make_fuel_transaction("B", 10, 4),
    ]
    tables = {
        "vehicle_registry": [
            (vin, None, None, None, dec(9 if vin == "D" else 10))
            for vin in [*"ABCD", None]
        ],
        "maintenance_schedules": [
            (vin, dec(day), service_type, dec(1))
            for vin, day, service_type in [*schedules, ("B", 25, None)]
        ],
        "fuel_transactions": fills,
        "fuel_receipts": [("A", dec(10), 1, 1, km) for km in (130, 150, None)],
    }
    assert run(
        fleet.maintenance_due,
        "vin last_service next_type due_soon km_since_service",
        **tables,
    ) == [
        ("A", dec(5), "Tyres", True, 50),
        ("B", dec(9), None, False, None),
        ("C", None, None, False, None),
    ]


def test_service_effect(run):
    readings = [(-1, 0), (0, 900), (1, 1_000), (15, 1_900), (29, 2_020), (30, 2_900)]
    fills = [make_fuel_transaction("A", *reading) for reading in readings]
    fills += [
        make_fuel_transaction(vin, day, km)
        for vin in "BC"
        for day, km in [(1, 0), (14, 100)]
    ] + [make_fuel_transaction("B", 16, 260)]
    schedules = [
        (vin, dec(15), service_type, dec(1))
        for vin in "ABC"
        for service_type in ("oil", "Oil", None)
    ]
    columns = "service_type services median_ratio"
    actual = run(
        fleet.service_effect,
        columns,
        maintenance_schedules=schedules,
        fuel_transactions=fills,
    )
    assert actual == [("Oil", 2, approx(1.4))]


def test_registry_history(run):
    rows = [
        ("A", None, 1),
        ("A", None, 5),
        ("A", None, 6),
        ("A", "Van", 6),
        (None, "Van", 7),
        ("A", "Van", 8),
    ]
    registry = [(vin, model, None, None, dec(day)) for vin, model, day in rows]
    assert run(
        build_vehicle_dimension,
        "valid_from valid_to model end_reason",
        vehicle_registry=registry * 2,
    ) == [
        (dec(1), dec(6), None, "changed"),
        (dec(6), dec(7), "Van", "removed"),
        (dec(8), None, "Van", None),
    ]


@pytest.mark.parametrize("shift", [0, 365])
def test_vehicle_utilisation_uses_archive_date_range_and_flags_untracked_vehicles(
    spark, run, tmp_path, shift
):
    other_readings = [
        (f"other {n}", None, day * DAY, 1, 50)
        for n in range(9)
        for day in (shift, shift + 3)
    ]
    vehicle_readings = [
        ("A", None, (shift + day) * DAY, 1, speed)
        for day, speed in [(0, 3), (1, 2.9), (2, 655.3), (-7_300, 50)]
    ]
    tables = {
        "gps_pings": make_pings(*vehicle_readings, *other_readings),
        "vehicle_assignments": [make_assignment(vin, 1, "a", 10) for vin in "AB"],
    }
    assert run(
        fleet.vehicle_utilisation,
        "vin staffed_days is_tracked driven_days idle_pay utilisation",
        **tables,
    ) == [
        ("A", 4, True, 1, 30, 0.25),
        ("B", 4, False, None, None, None),
    ]
    assert "LessThan(event_ts" in get_physical_plan(
        fleet.vehicle_utilisation(spark, str(tmp_path), dec(16), dec(17))
    )


def test_fuel_outlier_streaks(run):
    readings = [
        (1, 0),
        (2, 80),
        (3, 130),
        (4, 140, 0),
        (25, 220),
        (26, 320),
        (27, 330),
        (28, 340),
    ]
    fills = [make_fuel_transaction("A", *reading) for reading in readings] * 2
    actual = run(
        fuel.fuel_outlier_streaks,
        "first_fill last_fill fills worst_ratio",
        fuel_transactions=fills,
        **VANS,
    )
    assert actual == [(dec_timestamp(2), dec_timestamp(25), 3, 0.5)]


def test_model_efficiency_monthly(run):
    fills = [make_fuel_transaction(vin, -1, 0) for vin in "ABC"] + [
        make_fuel_transaction("A", 0, 88, hour=23),
        make_fuel_transaction("A", 1, 138),
        make_fuel_transaction("B", 2, 300, 30),
    ]
    columns = "month_start model fills vehicles fleet_kmpl median_kmpl outliers"
    assert run(
        fuel.model_efficiency_monthly,
        columns,
        fuel_transactions=[*fills, make_fuel_transaction("C", 2, 1)],
        **VANS,
    ) == [
        (date(2024, 11, 1), "Van", 1, 1, 8.8, 8.8, 0),
        (dec(1), None, 1, 1, 0.1, 0.1, 0),
        (dec(1), "Van", 2, 2, 8.75, 7.5, 1),
    ]


def test_driver_fuel_waste(run):
    fills = [
        make_fuel_transaction("A", day, km)
        for day, km in enumerate([0, 50, 150, 220, 320], 1)
    ]
    feed_rows = [
        make_history_row("A", "a", dec_epoch_seconds(2), dec_epoch_seconds(4)),
        make_history_row("A", "b", dec_epoch_seconds(5)),
    ]
    tables = {"fuel_transactions": fills * 2, "assignment_feed": feed_rows, **VANS}
    assert run(
        fuel.driver_fuel_waste, "driver_id fills outliers excess_liters", **tables
    ) == [
        (None, 1, 1, 3),
        ("a", 2, 1, 5),
        ("b", 1, 0, 0),
    ]


def test_gps_odometer_check(run):
    fills = [
        make_fuel_transaction("A", 16, km, hour=hour)
        for hour, km in enumerate([0, 10, 30, 30])
    ]
    track = [
        (-60, 1.0),
        (0, 1.01),
        (HOUR - 60, 1.02),
        (HOUR, 1.03),
        (HOUR + 1, 9),
        (9_000, 1.0),
        (9_060, 1.01),
    ]
    pings = make_pings(*(("A", None, second, lat, 50) for second, lat in track * 2))
    columns = "tracked_intervals odometer_km gps_km"
    assert run(
        fuel.gps_odometer_check, columns, fuel_transactions=fills, gps_pings=pings
    ) == [(1, 10, approx(STEP_KM))]


def test_fuel_price_outliers(run):
    rows = [(None, dec(1), 1, cost, None) for cost in (1, 2, 3, 3, 3, 5, 5.01, -9)]
    rows += [("A", dec(1), 2, 10, None), ("A", dec(1), 0, 9, None)]
    rows += [("A", None, 1, 99, None), ("A", dec(2), 1, 99, None)]
    assert run(
        fuel.fuel_price_outliers, "vin unit_price median_price", fuel_receipts=rows
    ) == [(None, 5.01, 4)]


def test_vehicle_operating_cost(run):
    rows = [
        ("A", dec(day), 1, *rest)
        for day, *rest in [(1, 50, 120), (1, None, 100), (9, -10, 200), (9, 0, None)]
    ]
    rows += [
        ("B", dec(1), 1, 5, 9),
        ("B", dec(2), 1, 5, 9),
        ("C", None, 1, 5, 9),
        rows[0],
    ]
    tables = {
        "fuel_receipts": rows,
        "vehicle_assignments": [
            make_assignment("A", 29, "a", 30),
            make_assignment("A", 31, "a", None),
        ],
    }
    assert run(
        fuel.vehicle_operating_cost,
        "vin fuel_cost driver_cost distance_km cost_per_km",
        **tables,
    ) == [
        ("A", 40, 60, 100, 1),
        ("B", 10, 0, None, None),
    ]


def test_zone_visits(run):
    track = [
        (0, 1),
        (0, 9),
        (600, 2),
        (1_200.5, 2),
        (1_201, 2.5),
        (1_202, 91),
        (1_203.5, 3),
        (1_204, 4),
        (1_205, 3),
    ]
    pings = make_pings(*(("A", None, second, lat, 0) for second, lat in track))
    columns = "first_ts zone_order dwell_seconds points"
    assert run(
        safety.zone_visits, columns, gps_pings=pings, restricted_zones=ZONES
    ) == [
        (at(0), 5, 600, 2),
        (at(1_200.5), 5, 0, 1),
        (at(1_201), 9, 2.5, 2),
        (at(1_205), 9, 0, 1),
    ]


def test_violation_attribution(run):
    readings = [
        ("a", -0.5, 9, 111),
        ("a", 0, 1, None),
        (None, 1, 9, 111),
        ("A", 9.5, 9, 111),
        ("a", 10, 9, 111),
    ]
    pings = make_pings(
        *(("A", *reading) for reading in readings),
        (None, "a", 1, 9, 111),
        ("A", "a", 1, 9, 110),
    )
    tables = {
        "restricted_zones": ZONES,
        "assignment_feed": [
            make_history_row(
                "A", "a", dec_epoch_seconds(16), dec_epoch_seconds(16) + 10
            )
        ],
    }
    outcomes = run(
        safety.violation_attribution, "ping_id outcome", gps_pings=pings, **tables
    )
    assert outcomes == list(
        enumerate(
            [
                "unassigned",
                "match",
                "unreported",
                "mismatch",
                "unassigned",
                "unassigned",
            ]
        )
    )


def test_driver_safety_scorecard(run):
    readings = [
        ("a", 0, 1, 111),
        ("a", 0, None, None),
        ("b", 0, 3, 0),
        ("b", 0, 9, 110),
        ("c", 0, 9, 0),
    ]
    pings = make_pings(
        *(
            ("A", *reading)
            for reading in [*readings, ("c", -1, 9, 0), (None, 0, 1, 111)]
        )
    )
    columns = "week_start driver_id overspeed_pings zone_pings violation_rate week_rank"
    assert run(
        safety.driver_safety_scorecard, columns, gps_pings=pings, restricted_zones=ZONES
    ) == [
        (dec(9), "c", 0, 0, 0, 1),
        (dec(16), "a", 1, 1, 0.5, 1),
        (dec(16), "b", 0, 1, 0.5, 1),
        (dec(16), "c", 0, 0, 0, 3),
    ]


def test_speeding_hotspots(run):
    readings = [
        ("A", 5, 111),
        ("a", 5, 250),
        ("A", 5, 110),
        ("A", 4, 111),
        (None, 4, 111),
        ("A", 3, 111),
    ]
    readings += [("A", -0.001, 111), ("A", 7, 251), ("A", 8, 110)]
    pings = make_pings(*((vin, None, 0, lat, speed) for vin, lat, speed in readings))
    columns = "hotspot_rank cell_lat speeding_vehicles overspeed_pings pings"
    assert run(safety.speeding_hotspots, columns, gps_pings=pings) == [
        (1, 500, 2, 2, 3),
        (2, 400, 1, 2, 2),
        (3, -1, 1, 1, 1),
        (4, 300, 1, 1, 1),
    ]


def test_origin_destination_flows(run):
    track = [
        (0, -0.005),
        (60, 0.005),
        (1_000, -0.005),
        (1_121, 0.005),
        (2_000, 0.005),
        (2_060, -0.005),
    ]
    pings = make_pings(
        *(
            ("A", None, second, lat, 50)
            for second, lat in [*track, (3_000, 1), (3_060, 1.01), (3_120, 1)]
        )
    )
    columns = "from_lat to_lat trips vehicles median_seconds mean_km"
    assert run(tracks.origin_destination_flows, columns, gps_pings=pings) == [
        (-1, 0, 2, 1, 90.5, approx(STEP_KM)),
        (0, -1, 1, 1, 60, approx(STEP_KM)),
    ]


def test_tracker_health(run):
    times = [(0, 900), (0, 901), (901, 900), (500, 900)]
    pings = [
        (ping_id, None, "A", None, 1, 1, 0, at(sent), at(received))
        for ping_id, (sent, received) in enumerate(times)
    ]
    columns = "vin pings bad_positions missing_times repeats late_pings early_pings out_of_order median_delay"
    assert run(
        tracks.tracker_health,
        columns,
        gps_pings=[*pings, (9, None, None, None, 0, 0, 0, None, at(0))],
    ) == [
        (None, 1, 1, 1, 0, 0, 0, 0, None),
        ("A", 4, 0, 0, 1, 1, 1, 1, 650),
    ]


def test_unit_calibration_includes_late_messages(run):
    def make_message_pair(vin, minute, gps_speed, telemetry_speed):
        event_time = at(60 * minute).isoformat()
        yield make_message(
            0,
            "gps",
            60 * minute,
            vehicle_id=vin,
            speed_kmph=gps_speed,
            timestamp=event_time,
        )
        yield make_message(
            0,
            "telemetry",
            DAY,
            vin=vin,
            speed=telemetry_speed,
            event_timestamp=event_time,
        )

    readings = [("A", n, 100, 111) for n in range(10)] + [
        ("A", 10, 19, 99),
        ("B", 0, 20, 30),
        ("B", 1, 50, None),
    ]
    messages = [row for reading in readings for row in make_message_pair(*reading)]
    columns = "vin matched_minutes disagreeing_minutes speed_factor is_miscalibrated"
    assert run(events.unit_calibration, columns, topic_messages=messages) == [
        ("A", 10, 10, 1.11, True),
        ("B", 1, 0, 1.5, None),
    ]


def test_driver_shifts(run):
    readings = [(0, 3), (4, 50), (9, 2.9), (15, 50), (19.5, 50)]
    pings = make_pings(
        *(("A", "a", hour * HOUR, 1, speed) for hour, speed in readings),
        ("A", None, 0, 1, 50),
    )
    assert run(
        tracks.driver_shifts, "end_ts rest_hours is_short_rest", gps_pings=pings
    ) == [
        (at(4 * HOUR), None, None),
        (at(15 * HOUR), 11, False),
        (at(19.5 * HOUR), 4.5, True),
    ]


def test_shared_driver_ids(run):
    second_vehicle_by_driver = {
        "a": ("B", 59, 3),
        "next minute": ("B", 60, 50),
        "parked": ("B", 0, 0),
        "nameless": (None, 0, 50),
    }
    readings = [
        ("A", driver, 120 * n, 1, 50)
        for driver in second_vehicle_by_driver
        for n in range(5)
    ]
    readings += [
        (vin, driver, 120 * n + offset, 1, kmph)
        for driver, (vin, offset, kmph) in second_vehicle_by_driver.items()
        for n in range(5)
    ]
    readings += [(vin, "briefly", 60 * n, 1, 50) for vin in "AB" for n in range(4)]
    actual = run(
        tracks.shared_driver_ids,
        "driver_id shared_minutes last_minute",
        gps_pings=make_pings(*readings),
    )
    assert actual == [("a", 5, at(480))]
