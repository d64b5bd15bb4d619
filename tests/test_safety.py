"""Tests for restricted zones, safety violations and their aggregate reports."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import rand

from roadledger.definitions import build_definition
from roadledger.jobs import safety as jobs
from roadledger.operators.grid import Grid
from roadledger.plans.safety import conduct, reports
from roadledger.plans.safety.dashboards import violation_rollup
from roadledger.plans.safety.speeding import speeding_episodes
from roadledger.plans.safety.violations import (
    flag_events,
    safety_violations,
    build_violation_facts,
    deduplicate_facts,
)
from roadledger.plans.safety.zones import ZoneIndex, audit_zones, zone_crossings
from roadledger.plans.tracks.points import track_points, track_steps
from roadledger.sources.tables import read_table, read_tables, table_path
from roadledger.sources.targets import Target
from tests.building import (
    at,
    create_df,
    pings,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

NAN = float("nan")


def create_zones_df(*rectangles):
    return table(
        "restricted_zones", [(order, *zone) for order, zone in enumerate(rectangles)]
    )


@pytest.fixture(scope="module")
def many_zones_dir(tmp_path_factory):
    """Write zones from tiny to larger than the globe, some zero-area or inverted, and pings on and near their corners."""
    rng = random.Random(8)
    rectangles = []
    for order in range(1_500):
        lat, lon = round(rng.uniform(-3, 3), 2), round(rng.uniform(-3, 3), 2)
        height, width = (
            rng.choices([-0.01, 0, 0.01, 0.125, 0.5, 9], [5, 5, 300, 60, 10, 1])[0]
            for _ in "ab"
        )
        rectangles.append(
            (
                order * 2,
                rng.choice(["a", "b", None]),
                lat,
                lat + height,
                lon,
                lon + width,
            )
        )
    rectangles += [
        (9_000, "half", 0, 90, -180, 180),
        (9_001, "beyond", -1e9, -2, -500, 500),
        (9_002, "open", None, 1, 0, 1),
    ]
    positions = [
        (zone[lat_idx], zone[lon_idx])
        for zone in rectangles
        for lat_idx, lon_idx in ((2, 4), (3, 5))
    ]
    positions += [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(3_000)] + [
        (NAN, 1),
        (-300, 400),
        (-300, 501),
    ]
    ping_rows = [
        (n, None, "v", "d", lat, lon, 50, at(n), at(n))
        for n, (lat, lon) in enumerate(positions)
    ]
    return write_tables(
        tmp_path_factory.mktemp("zones"),
        restricted_zones=rectangles,
        gps_pings=ping_rows,
    )


@pytest.mark.parametrize(
    ("grid", "limit"), [(Grid(), 2**26), (Grid(0.3), 0)], ids=["broadcast", "shuffled"]
)
def test_zone_index_returns_first_matching_zone(
    spark, settings, many_zones_dir, grid, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pings_df, zones_df = read_tables(
        spark, many_zones_dir, "gps_pings", "restricted_zones"
    )
    tagged_df = ZoneIndex.build(zones_df, grid, limit).tag(
        pings_df.select("ping_id", "latitude", "longitude")
    )
    assert ("hashpartitioning" in get_physical_plan(tagged_df)) == (limit == 0)
    assert_matches_sql(
        tagged_df, "zone_tags", many_zones_dir, ignoring=["latitude", "longitude"]
    )


def test_audit_detects_overlaps_between_zones_of_all_sizes(spark, many_zones_dir):
    audit_df = audit_zones(read_table(spark, many_zones_dir, "restricted_zones")).drop(
        "zone_order"
    )
    assert_same_rows(
        audit_df,
        run_sql(build_definition("zone_audit"), many_zones_dir).drop_columns(
            "file_position"
        ),
    )


def test_violation_rule_edge_cases():
    zones_df = create_zones_df(
        ("west", 10, 20, 10, 20), ("east", 15, 25, 15, 25), (None, 40, 41, 40, 41)
    )
    cases = [
        ((0, 0, 110), None),
        ((0, 0, 110.01), (True, False, None)),
        ((10, 20, 50), (False, True, "west")),
        ((9.999999, 20, 50), None),
        ((17, 17, 50), (False, True, "west")),
        ((22, 22, 130), (True, True, "east")),
        ((12, 12, None), (None, True, "west")),
        ((0, 0, None), None),
        ((None, 12, 120), (True, False, None)),
        ((NAN, 12, NAN), (True, False, None)),
        ((40, 40, 50), (False, True, None)),
    ]
    flagged_df = flag_events(
        pings(("v", 0, *reading) for reading, _ in cases), zones_df
    )
    facts_df = build_violation_facts(flagged_df, "ping_id", now=at(5))
    assert collect_sorted_rows(
        facts_df,
        "ping_id",
        "is_overspeeding",
        "is_restricted_zone",
        "zone_name",
        "ingestion_time",
    ) == [(ping_id, *flags, at(5)) for ping_id, (_, flags) in enumerate(cases) if flags]


def test_facts_from_archived_messages_match_streaming_job(spark, rough_dir):
    assert_matches_sql(
        reports.safety_violations(spark, rough_dir),
        "live_violations",
        rough_dir,
        ["ingestion_time"],
    )


def test_violations_plan_parses_json_once_without_python_udfs_or_shuffles(
    spark, small_dir
):
    plan = get_physical_plan(
        safety_violations(
            *read_tables(spark, small_dir, "topic_messages", "restricted_zones")
        )
    )
    assert not any(
        keyword in plan
        for keyword in ("Python", "hashpartitioning", "NestedLoop", "Cartesian")
    )
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<payload:binary>" in plan


def test_rollup_returns_only_grand_total_without_zones_or_violations():
    flagged_df = flag_events(pings([("v", 0, 1, 1, 50)]), create_zones_df())
    assert collect_sorted_rows(
        violation_rollup(flagged_df, create_df("vin string, model string", []))
    ) == [(0, None, None, None, 0, 0, 0)]


def test_touching_zone_boundary_is_not_a_crossing():
    tracks = {
        "through": [(1.005, 0.99), (1.005, 1.02)],
        "diagonal": [(0.999, 1.005), (1.005, 0.999)],
        "along the edge": [(1.0, 0.99), (1.0, 1.02)],
        "past the corner": [(0.995, 1.005), (1.005, 0.995)],
        "ends inside": [(1.005, 0.99), (1.005, 1.005)],
    }
    readings = [
        (vin, 60 * n, *position, 50)
        for vin, endpoints in tracks.items()
        for n, position in enumerate(endpoints)
    ]
    crossings_df = zone_crossings(
        track_steps(track_points(pings(readings))),
        create_zones_df(("yard", 1, 1.01, 1, 1.01)),
    )
    assert collect_sorted_rows(crossings_df, "vin") == [("diagonal",), ("through",)]


def test_speeding_episode_ends_at_speed_limit_or_after_gap_over_five_minutes():
    speeds = {
        3_400: 120,
        3_700: 130,
        4_001: 125,
        4_010: 110,
        4_020: 111,
        4_030: 655,
        4_040: 112,
    }
    episodes_df = speeding_episodes(
        pings(("v", second, None, None, speed) for second, speed in speeds.items())
    )
    assert collect_sorted_rows(episodes_df, "start_ts", "pings", "max_speed") == [
        (at(3_400), 2, 130),
        (at(4_001), 1, 125),
        (at(4_020), 2, 112),
    ]


def test_repeat_offender_window_excludes_violation_exactly_one_day_old():
    seconds_by_vin = {
        "just in": [1, *range(86_392, 86_401)],
        "just out": [0, 86_400, *range(86_392, 86_401)],
    }
    readings = [
        (vin, second, 1, 1, 120)
        for vin, seconds in seconds_by_vin.items()
        for second in seconds
    ]
    offenders_df = conduct.repeat_offenders(
        flag_events(pings(readings), create_zones_df())
    )
    assert collect_sorted_rows(offenders_df) == [
        ("driver of just in", at(86_400), 10, at(86_400), 10)
    ]


def test_review_sample_is_uniform_and_deterministic():
    readings = [
        (f"v{vehicle}", second, 1, 1, 120)
        for vehicle in range(400)
        for second in range(10)
    ]
    flagged_df = flag_events(
        pings([*readings, ("rare", 0, 1, 1, 120), ("rare", 0, 1, 1, 130)]),
        create_zones_df(),
    )
    sample_df = conduct.violation_review_sample(flagged_df)
    assert_same_rows(
        sample_df, conduct.violation_review_sample(flagged_df.repartition(5, rand(1)))
    )

    sampled_rows = collect_sorted_rows(
        sample_df, "vin", "event_ts", "candidates", "sample_weight"
    )
    assert sampled_rows[0] == ("rare", at(0), 1, 1.0)
    assert set(
        Counter(
            (vin, count, weight) for vin, _, count, weight in sampled_rows[1:]
        ).items()
    ) == {((f"v{vehicle}", 10, 2.0), 5) for vehicle in range(400)}
    assert all(
        160 < count < 240
        for count in Counter(
            event_ts for _, event_ts, _, _ in sampled_rows[1:]
        ).values()
    )


def test_approx_speed_percentiles_are_within_rank_error(spark, rough_dir):
    sql = f"""
        SELECT zone_order, list(speed_kmph) AS speeds FROM ({build_definition("flagged_pings")})
        SEMI JOIN ({build_definition("placed_pings")}) USING (ping_id) WHERE speed_kmph BETWEEN 3 AND 250 GROUP BY 1
    """
    speeds_by_zone = {
        row["zone_order"]: np.array(row["speeds"])
        for row in run_sql(sql, rough_dir).to_pylist()
    }
    estimates = reports.approx_speed_percentiles(spark, rough_dir).collect()
    assert {row.zone_order: row.pings for row in estimates} == {
        zone: len(speeds) for zone, speeds in speeds_by_zone.items()
    }
    for row in estimates:
        for quantile, value in ((0.5, row.p50), (0.85, row.p85), (0.99, row.p99)):
            assert np.mean(speeds_by_zone[row.zone_order] < value) <= quantile + 0.002
            assert np.mean(speeds_by_zone[row.zone_order] <= value) >= quantile - 0.002


def test_distinct_vehicles_per_zone_are_estimated_from_stored_sketches(
    spark, rough_dir
):
    sql = f"""
        SELECT zone_order, CAST(event_ts AS DATE) AS day, vehicle_id FROM ({build_definition("flagged_pings")})
        WHERE is_restricted_zone AND vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    """
    vins_by_zone_day = defaultdict(list)
    for row in run_sql(sql, rough_dir).to_pylist():
        vins_by_zone_day[row["zone_order"], row["day"]].append(row["vehicle_id"])
    estimates = collect_sorted_rows(jobs.count_zone_vehicles(spark, rough_dir))
    assert len(estimates) == len(vins_by_zone_day)
    for zone, day, ping_count, daily, weekly in estimates:
        weekly_vins = {
            vin
            for days_ago in range(7)
            for vin in vins_by_zone_day[zone, day - timedelta(days_ago)]
        }
        assert ping_count == len(vins_by_zone_day[zone, day])
        assert (daily, weekly) == pytest.approx(
            (len(set(vins_by_zone_day[zone, day])), len(weekly_vins)), rel=0.03, abs=1
        )


def test_backfill_overwrites_facts_and_compaction_deduplicates_appends(
    spark, rough_dir, tmp_path
):
    target = Target(str(tmp_path / "facts"))
    input_paths = table_path(rough_dir, "gps_pings"), table_path(
        rough_dir, "restricted_zones"
    )
    jobs.backfill_violations(spark, *input_paths, target, limit=60)
    facts_df = jobs.rebuild_violation_facts(spark, rough_dir, target)
    assert_matches_sql(
        facts_df, "archived_violations", rough_dir, ignoring=["ingestion_time"]
    )
    initial_count = facts_df.count()
    expected = deduplicate_facts(facts_df).drop("ingestion_time").toArrow()

    jobs.backfill_violations(spark, *input_paths, target, append=True)
    counts_df = (
        jobs.compact_violations(spark, target.path)
        .groupBy()
        .sum("rows_before", "rows_after")
    )
    assert collect_sorted_rows(counts_df) == [(2 * initial_count, expected.num_rows)]
    assert_same_rows(
        spark.read.parquet(target.path).drop("ingestion_time", "event_date"), expected
    )

    compacted_files = sorted((tmp_path / "facts").glob("*/*.parquet"))
    assert len(compacted_files) == len({file.parent for file in compacted_files})
    assert (
        jobs.compact_violations(spark, target.path).filter("rows_removed > 0").isEmpty()
    )
    assert sorted((tmp_path / "facts").glob("*/*.parquet")) == compacted_files
