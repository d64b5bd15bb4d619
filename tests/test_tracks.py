"""Edge-case tests for trips, idle stops, driving hours and track simplification."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from roadledger.operators.kernels import simplify_lines
from roadledger.operators.proximity import find_repeated_encounters
from roadledger.plans.tracks import reports
from roadledger.plans.tracks.encounters import convoy_pairs
from roadledger.plans.tracks.points import track_points, track_resample
from roadledger.plans.tracks.simplifying import track_simplify
from roadledger.plans.tracks.trips import idle_stops, trip_segments
from roadledger.plans.tracks.working_time import driver_daily_hours
from tests.building import at, create_df, pings, collect_sorted_rows
from tests.comparing import get_physical_plan


def distance_to_segment(point, start, end):
    (x, y), (dx, dy) = ((p[0] - start[0], p[1] - start[1]) for p in (point, end))
    fraction = (
        min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(x - fraction * dx, y - fraction * dy)


def douglas_peucker_size(line, tolerance):
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    farthest_index = distances.index(max(distances))
    if distances[farthest_index] <= tolerance:
        return 2
    return (
        douglas_peucker_size(line[: farthest_index + 1], tolerance)
        + douglas_peucker_size(line[farthest_index:], tolerance)
        - 1
    )


def assert_within_tolerance(line, retained_indices, tolerance):
    assert (retained_indices[0], retained_indices[-1]) == (0, len(line) - 1)
    for a, b in pairwise(retained_indices):
        assert all(
            distance_to_segment(point, line[a], line[b]) <= tolerance + 1e-12
            for point in line[a:b]
        )


def test_trip_spans_ten_minute_gap_and_excludes_gps_jumps_from_distance():
    track = [
        (3_300, 1.0),
        (3_900, 1.01),
        (3_901, 9.0),
        (3_902, 1.01),
        (4_502.000001, 1.02),
        (9_000, 1.0),
        (9_001, 1.0),
    ]
    trips_df = trip_segments(
        track_points(pings(("v", second, lat, 1, 50) for second, lat in track))
    )
    assert collect_sorted_rows(
        trips_df, "start_ts", "end_ts", "points", "distance_km"
    ) == [
        (at(3_300), at(3_902), 4, pytest.approx(1.11195, abs=1e-5)),
        (at(9_000), at(9_001), 2, 0.0),
    ]


def test_null_speed_ends_idle_stop():
    speeds = {0: 0, 300: 2.9, 360: None, 420: 0, 719: 0, 780: 3}
    stops_df = idle_stops(
        track_points(
            pings(("v", second, 1, 1, speed) for second, speed in speeds.items())
        )
    )
    assert collect_sorted_rows(stops_df, "start_ts", "end_ts", "points") == [
        (at(0), at(300), 2)
    ]


def test_driving_time_is_split_at_midnight():
    hours_df = driver_daily_hours(
        pings(("v", second, None, None, 50) for second in range(86_000, 173_500, 500))
    )
    assert collect_sorted_rows(
        hours_df, "work_date", "stretches", "driving_seconds"
    ) == [
        (date(2024, 12, 16), 1, 400),
        (date(2024, 12, 17), 1, 86_400),
        (date(2024, 12, 18), 1, 200),
    ]


def test_resampling_interpolates_only_short_gaps():
    track = [(30, 1.0), (150, 2.0), (180, 5.0), (900, 6.0), (1_501, 7.0)]
    resampled_df = track_resample(
        track_points(pings(("v", second, lat, 1, 50) for second, lat in track))
    )
    assert collect_sorted_rows(
        resampled_df, "minute_ts", "latitude", "is_interpolated"
    ) == [
        (at(60), 1.25, True),
        (at(120), 1.75, True),
        (at(180), 5.0, False),
        (at(900), 6.0, False),
    ]


@pytest.mark.parametrize("crowd", [1, 9, 1_000])
def test_dense_cell_handling_preserves_all_encounters_of_frequent_pairs(crowd):
    rng = random.Random(5)
    days = (0, 1)
    minutes = range(8)
    # Positions are 0.17 km apart, so only identical or adjacent positions fall within the radius.
    positions = {
        (v, d, m): rng.choice([0, 0, 1, 2, 5, 9])
        for v in range(30)
        for d in days
        for m in minutes
    }
    rows = [
        (v, d, 8 * d + m, 0.0015 * position, 20.0)
        for (v, d, m), position in positions.items()
    ]
    expected_counts = Counter(
        (a, b, d)
        for a, b in combinations(range(30), 2)
        for d in days
        for m in minutes
        if abs(positions[a, d, m] - positions[b, d, m]) <= 1
    )
    points_df = create_df(
        "vin int, day int, minute int, latitude double, longitude double", rows
    )
    counts_df = (
        find_repeated_encounters(points_df, "vin", "day", "minute", 0.2, 4, crowd)
        .groupBy("a", "b", "day")
        .count()
    )
    assert collect_sorted_rows(counts_df.filter("count >= 4")) == sorted(
        (*pair, n) for pair, n in expected_counts.items() if n >= 4
    )


def test_transient_dense_cell_skips_pairwise_comparison(spark):
    convoy_df = pings(
        (vin, 60 * minute, 1 + minute, 1, 50) for vin in "ab" for minute in range(5)
    )
    vehicle_ids = explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    dense_cell_df = convoy_df.filter("ping_id = 0").withColumn(
        "vehicle_id", vehicle_ids
    )
    assert collect_sorted_rows(
        convoy_pairs(convoy_df.union(dense_cell_df)),
        "vin_a",
        "vin_b",
        "minutes_together",
    ) == [("a", "b", 5)]


def test_track_steps_scans_and_shuffles_once_with_column_pruning(spark, small_dir):
    plan = get_physical_plan(reports.track_steps(spark, small_dir))
    assert plan.count("gps_pings.parquet") == plan.count("hashpartitioning") == 1
    assert "IsNotNull(vehicle_id)" in plan
    assert "driver_id" not in plan and "event_type" not in plan


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=30
        ),
        min_size=1,
    )
)
def test_simplify_lines_stays_within_tolerance(lines):
    rows = [
        [
            {"n": n, "latitude": y / 1, "longitude": x / 1}
            for n, (x, y) in enumerate(line)
        ]
        for line in lines
    ]
    (batch,) = simplify_lines([pa.record_batch({"points": rows})], 2.5)
    for line, simplified_line in zip(lines, batch["points"].to_pylist(), strict=True):
        assert_within_tolerance(line, [point["n"] for point in simplified_line], 2.5)


def test_simplified_trips_stay_within_tolerance_with_few_points(spark, data_dir):
    tracks = defaultdict(dict)
    retained_timestamps = defaultdict(set)
    for vin, ts, *position in collect_sorted_rows(
        reports.track_points(spark, data_dir),
        "vin",
        "event_ts",
        "latitude",
        "longitude",
    ):
        tracks[vin][ts] = position
    for vin, ts, start, *position in collect_sorted_rows(
        reports.track_simplify(spark, data_dir)
    ):
        assert tracks[vin][ts] == position
        retained_timestamps[vin, start].add(ts)

    trips = collect_sorted_rows(
        reports.trip_segments(spark, data_dir), "vin", "start_ts", "end_ts"
    )
    reference_point_count = 0
    assert set(retained_timestamps) == {(vin, start) for vin, start, _ in trips}
    for vin, start, end in trips:
        timestamps = [ts for ts in tracks[vin] if start <= ts <= end]
        line = [tracks[vin][ts] for ts in timestamps]
        assert_within_tolerance(
            line,
            [
                n
                for n, ts in enumerate(timestamps)
                if ts in retained_timestamps[vin, start]
            ],
            0.001,
        )
        reference_point_count += douglas_peucker_size(line, 0.001)
    assert sum(map(len, retained_timestamps.values())) <= 1.02 * reference_point_count


@pytest.mark.parametrize("is_hot", [False, True])
def test_long_trip_simplification_matches_reference_douglas_peucker(
    monkeypatch, is_hot
):
    if not is_hot:
        monkeypatch.undo()
    curved_line = [(1 + 0.02 * math.sin(n / 600), 1 + n / 10_000) for n in range(5_000)]
    lines = {
        "curved": curved_line,
        "straight": [(1, 1 + n / 10_000) for n in range(30_000)],
        "lone": [(1, 1)],
    }
    points_df = track_points(
        pings(
            (vin, n, *position, 50)
            for vin, line in lines.items()
            for n, position in enumerate(line)
        )
    )
    retained_indices = defaultdict(list)
    for vin, ts, start, *_ in collect_sorted_rows(
        track_simplify(points_df, points_per_line=1_000)
    ):
        assert start == at(0)
        retained_indices[vin].append(int((ts - start).total_seconds()))
    assert retained_indices["straight"] == [0, 29_999] and not retained_indices["lone"]
    assert len(retained_indices["curved"]) == douglas_peucker_size(curved_line, 0.001)
    assert_within_tolerance(curved_line, retained_indices["curved"], 0.001)
