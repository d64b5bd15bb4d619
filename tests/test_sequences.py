"""Compare the sliced sequence operators with pure-Python reference implementations."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from roadledger.operators import slices
from roadledger.operators.sequences import (
    runs,
    with_next,
    with_previous,
    with_running_max,
    with_running_sum,
)
from roadledger.operators.slices import Ordering, slice_and_deduplicate, slice_hot_keys
from tests.building import create_df, collect_sorted_rows

ORDER = Ordering(["key"], ["t"])


@pytest.fixture(scope="module")
def series():
    """Return sorted (time, value) pairs per key, including a null key, a hot key and a key whose first time is null."""
    rng = random.Random(1)
    sizes = {"hot": 400, "sparse": 12, "single": 1, None: 30}
    times_by_key = {
        key: sorted(rng.sample(range(-200, 400), size)) for key, size in sizes.items()
    }
    times_by_key["sparse"].insert(0, None)
    return {
        key: [(t, rng.choice([-3, 1, 2, 4, 5, 7])) for t in times]
        for key, times in times_by_key.items()
    }


@pytest.fixture(scope="module")
def whole(series):
    return create_df(
        "key string, t long, v long",
        [(key, *row) for key, key_rows in series.items() for row in key_rows],
    )


@pytest.fixture(
    params=["whole keys", 1, 7, 10_000, "measured"], ids="slices: {}".format
)
def rows(request, whole, monkeypatch, settings):
    if request.param == "whole keys":
        return whole
    if request.param == "measured":
        monkeypatch.setattr(slices, "SMALL_GROUP_ROWS", 10)
        settings(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "10",
            }
        )
        return slice_hot_keys(whole, ORDER, floor(col("t") / 150))
    return whole.withColumn(
        "slice", coalesce(floor(col("t") / request.param), lit(-1_000))
    )


def test_lag_and_lead_cross_slice_boundaries(series, rows):
    adjacent_pairs = {
        (key, *prev, *curr)
        for key, key_rows in series.items()
        for prev, curr in pairwise(key_rows)
    }
    first_rows = {(key, None, None, *key_rows[0]) for key, key_rows in series.items()}
    last_rows = {(key, *key_rows[-1], None, None) for key, key_rows in series.items()}

    lag_rows = (
        with_previous(rows, ORDER, ["t", "v"])
        .select("key", "previous.*", "t", "v")
        .collect()
    )
    lead_rows = (
        with_next(rows, ORDER, ["t", "v"]).select("key", "t", "v", "next.*").collect()
    )
    assert len(lag_rows) == len(lead_rows) == len(adjacent_pairs) + len(series)
    assert set(map(tuple, lag_rows)) == adjacent_pairs | first_rows
    assert set(map(tuple, lead_rows)) == adjacent_pairs | last_rows


def test_running_aggregates_carry_across_slices(series, rows):
    running_sum_df = with_running_sum(rows, ORDER, "total", col("v"))
    result_df = with_running_max(running_sum_df, ORDER, "peak", col("total"))
    expected = set()
    for key, key_rows in series.items():
        totals = list(accumulate(v for _, v in key_rows))
        expected |= {
            (key, t, *aggs)
            for (t, _), *aggs in zip(
                key_rows, totals, accumulate(totals, max), strict=True
            )
        }
    assert set(collect_sorted_rows(result_df, "key", "t", "total", "peak")) == expected


def test_runs_are_merged_across_slice_boundaries(series, rows):
    result_df = runs(
        rows,
        ORDER,
        ["v"],
        continues=lambda prev, curr: (prev["v"] > 0) == (curr["v"] > 0),
        measures={"top": (F.max, col("v"))},
        step_sums={"climb": lambda prev, curr: F.abs(curr["v"] - prev["v"])},
    )
    expected = []
    for key, key_rows in series.items():
        for _, group in groupby(key_rows, key=lambda row: row[1] > 0):
            times, values = zip(*group, strict=True)
            abs_diff_sum = sum(abs(curr - prev) for prev, curr in pairwise(values))
            expected.append(
                (key, times[0], times[-1], len(times), max(values), abs_diff_sum)
            )
    actual = result_df.select(
        "key", "first.t", "last.t", "length", "top", "climb"
    ).collect()
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == set(expected)


def test_filtered_runs_end_at_non_matching_rows(series, rows):
    # The predicate is null when the value is 1, and null must be treated as false.
    result_df = runs(rows, ORDER, of=when(col("v") != 1, col("v") > 1))
    expected = []
    for key, key_rows in series.items():
        groups = [
            list(group)
            for is_match, group in groupby(key_rows, key=lambda row: row[1] > 1)
            if is_match
        ]
        expected += [(key, group[0][0], group[-1][0], len(group)) for group in groups]
    actual = result_df.select("key", "first.t", "last.t", "length").collect()
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == set(expected)


@pytest.mark.parametrize(
    "period", [100, 1_000_000], ids=["over many periods", "in one burst"]
)
def test_hot_key_is_distributed_across_partitions(spark, settings, period):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    hot_key_df = spark.range(40_000).select(
        lit("hot").alias("key"), col("id").alias("t")
    )
    lag_df = with_previous(
        slice_hot_keys(hot_key_df, ORDER, floor(col("t") / period)), ORDER, ["t"]
    )
    counts_df = lag_df.groupBy(spark_partition_id()).agg(
        count_if(col("previous.t") == col("t") - 1).alias("rows")
    )
    counts = [count for (count,) in collect_sorted_rows(counts_df, "rows")]
    assert sum(counts) == 40_000 - 1 and max(counts) < 40_000 / 5


def test_only_hot_keys_are_sliced(spark):
    uniform_df = spark.range(40_000).select(
        (col("id") % 100).alias("key"), col("id").alias("t")
    )
    assert not slices.is_sliced(slice_hot_keys(uniform_df, ORDER, col("t")))
    skewed_df = slice_hot_keys(
        uniform_df.withColumn("key", greatest("key", lit(33))), ORDER, col("t")
    )
    assert collect_sorted_rows(
        skewed_df.filter("slice IS NOT NULL").select("key").distinct()
    ) == [(33,)]


def test_hot_key_is_detected_at_default_thresholds_without_changing_schema(
    spark, monkeypatch
):
    monkeypatch.undo()
    key_col = greatest(col("id") % 300, lit(100)).alias("key")
    input_dfs = (
        spark.range(size).select(key_col, col("id").alias("t"))
        for size in (3_000, 300_000)
    )
    small_df, large_df = (
        slice_hot_keys(df, ORDER, floor(col("t") / 1_000)) for df in input_dfs
    )
    assert small_df.dtypes == large_df.dtypes and not slices.is_sliced(small_df)
    assert collect_sorted_rows(
        large_df.filter("slice IS NOT NULL").select("key").distinct()
    ) == [(100,)]
    assert (
        with_previous(large_df, ORDER, ["t"]).filter("previous IS NULL").count() == 200
    )


def test_deduplication_keeps_preferred_row_among_many_duplicates(spark):
    time_col = when(col("id") < 20, floor(col("id") / 2))
    duplicates_df = spark.range(30_000).select(
        lit("stuck").alias("key"), time_col.alias("t"), "id"
    )
    deduplicated_df = slice_and_deduplicate(
        duplicates_df, ORDER, col("t"), prefer=[desc("id")]
    )
    assert collect_sorted_rows(deduplicated_df, "t", "id") == [
        (None, 29_999),
        *((t, 2 * t + 1) for t in range(10)),
    ]
    assert (
        slice_and_deduplicate(duplicates_df.drop("id"), ORDER, col("t")).count() == 11
    )
