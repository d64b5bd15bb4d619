"""Tests for joins, interval lookups and medians on skewed data."""

import random
import statistics
from itertools import combinations, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from roadledger.functions.times import DAY
from roadledger.operators.intervals import find_overlapping_pairs, point_in_time_join
from roadledger.operators.joins import block_join, broadcast_if_small, lookup_join
from roadledger.operators.medians import aggregate_with_median
from tests.building import create_df, collect_sorted_rows
from tests.comparing import assert_same_rows, get_physical_plan
from tests.counting import counted_work


def test_lookup_join_is_null_safe_only_when_requested():
    df = create_df("k int", [(1,), (2,), (None,)])
    lookup_df = create_df("k int, name string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"], nulls_match=True)) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"], "left_anti")) == [
        (None,),
        (2,),
    ]


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "k", expr("if(id % 10 = 0, id % 997, 0)")
    )
    joined = (
        lookup_join(df, df.groupBy("k").count(), ["k"])
        .groupBy("k")
        .agg(F.max(col("count") + col("id")))
    )
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


def test_broadcasts_only_small_tables(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(df, limit=1_000), "id")
    )


def test_block_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    left = spark.range(300).select(least("id", lit(100)), "id").toDF("k", "a")
    right = left.toDF("k", "b")
    joined = block_join(left, right, ["k"], rows_per_block=5)
    assert_same_rows(joined, left.join(right, "k"))
    assert joined.filter("k = 100").select(spark_partition_id()).distinct().count() > 4


def test_point_in_time_join_selects_version_valid_at_event_time():
    rng = random.Random(2)
    versions = []
    for key in "ab":
        starts = sorted(rng.sample(range(-50, 300), 40))
        versions += [
            (key, start, rng.randint(start + 1, next_start))
            for start, next_start in pairwise(starts)
        ]
        versions.append((key, starts[-1], None))
    events = [
        (key, second)
        for key in ("a", "b", "unknown", None)
        for second in (*range(-60, 400), None, 7)
    ]

    actual = point_in_time_join(
        create_df("k string, t long", events),
        create_df("k string, s long, e long", versions),
        "k",
        col("t"),
        "s",
        "e",
        10,
    )

    def find_version_start(key, second):
        matches = (
            s
            for k, s, e in versions
            if k == key
            and second is not None
            and s <= second
            and (e is None or second < e)
        )
        return next(matches, None)

    expected = create_df(
        "k string, t long, s long",
        [(*event, find_version_start(*event)) for event in events],
    )
    assert_same_rows(actual.select("k", "t", "version.s"), expected)


def test_finds_overlapping_pairs_for_mixed_interval_lengths():
    rng = random.Random(3)
    intervals = [("touching", 0, 0, 10), ("touching", 1, 10, 20)]
    for interval_id in range(2, 250):
        start = rng.randrange(-500, 5_000, 10)
        length = rng.choice([1, 10, 64, 700, 10**9, None])
        intervals.append(
            (rng.choice("aab"), interval_id, start, length and start + length)
        )

    def overlaps(a, b):
        return a[0] == b[0] and all(
            end is None or max(a[2], b[2]) < end for end in (a[3], b[3])
        )

    pairs = find_overlapping_pairs(
        create_df("k string, id long, s long, e long", intervals), "k", "s", "e", ["id"]
    )
    actual = pairs.select(
        least("earlier.id", "later.id"), greatest("earlier.id", "later.id")
    )
    assert collect_sorted_rows(actual) == [
        (a[1], b[1]) for a, b in combinations(intervals, 2) if overlaps(a, b)
    ]


def test_prunes_non_overlapping_intervals_before_join(spark):
    rows = [
        (key, n, 4_000 * n, 4_000 * n + 7 * 8 ** (n % 4))
        for key in range(100)
        for n in range(20)
    ]
    intervals = create_df("k int, id long, s long, e long", [*rows, (0, 20, 6, 7)])
    with counted_work(spark) as metrics:
        pairs = find_overlapping_pairs(intervals, "k", "s", "e", ["id"])
        assert pairs.select("k", "earlier.id", "later.id").collect() == [(0, 0, 20)]
    assert len(rows) < metrics["rows_shuffled"] < 2 * len(rows)
    assert "Broadcast" not in get_physical_plan(pairs)


def test_finds_overlaps_across_hot_key_slices_with_nulls_and_duplicates():
    hot_key_rows = [
        ("hot", n, n * DAY // 2, (n + 1) * DAY // 2) for n in range(-100, 100)
    ]
    hot_key_rows += [
        ("hot", 200, -9 * DAY - 1, -2 * DAY),
        ("hot", 201, DAY - 1, DAY + 1),
        ("hot", 202, 45 * DAY, None),
    ]
    edge_case_rows = [
        (key, *interval)
        for key in ("odd", None)
        for interval in [(1, 0, 9), (1, 0, 9), (1, 0, None), (None, 8, 9)]
    ]
    intervals = create_df(
        "k string, id long, s long, e long", hot_key_rows + edge_case_rows
    )
    earlier, later = (
        intervals.select("k", struct("s", "id", "e").alias(name))
        for name in ("earlier", "later")
    )
    expected = earlier.join(later, "k").filter(
        "earlier < later AND (earlier.e IS NULL OR later.s < earlier.e)"
    )
    assert_same_rows(find_overlapping_pairs(intervals, "k", "s", "e", ["id"]), expected)


def test_empty_input_and_adjacent_intervals_have_no_overlaps():
    for intervals in ([], [("a", 0, 0, 5), ("a", 1, 5, None)]):
        assert find_overlapping_pairs(
            create_df("k string, id long, s long, e long", intervals),
            "k",
            "s",
            "e",
            ["id"],
        ).isEmpty()


def test_median_is_exact_for_large_groups():
    rng = random.Random(4)
    groups = {
        "even": [rng.lognormvariate(0, 5) for _ in range(30_000)],
        "odd": [rng.gauss(0, 1) for _ in range(4_001)],
        "two values": [1.0] * 500 + [9.0] * 500,
        "mostly equal": [5.0] * 900 + [rng.uniform(5, 10) for _ in range(300)],
        "infinite": [
            float("-inf"),
            float("inf"),
            float("inf"),
            *map(float, range(200)),
        ],
        "small": [3.0, 4.0],
        None: [float(n) for n in range(100)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("empty", None)]
    result = aggregate_with_median(
        create_df("k string, v double", rows),
        ["k"],
        "median",
        col("v"),
        F.max("v").alias("top"),
        values_per_group=50,
    )
    expected = [
        (key, max(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        result,
        create_df(
            "k string, top double, median double", [*expected, ("empty", None, None)]
        ),
    )
