"""Mitigate data skew by splitting hot keys into consecutive slices that each fit in a task.

A window partitioned by vehicle sorts all of a vehicle's rows in one task, so key sizes are estimated first:

- a normal key is not split;
- a hot key is split by period, such as the hour;
- a period that is itself hot is range-partitioned into equal-sized slices.

Rows of a hot key get a `slice` number that is non-decreasing in the key's sort order. It is null for other
keys, so the schema does not depend on data volume. It remains valid after filtering rows or adding
columns. The operators in `sequences` run per key and slice, then correct for slice boundaries.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from roadledger.operators.ranking import deduplicate_by_key
from roadledger.session import changed_settings, get_shuffle_partitions
from roadledger.sources.scratch import materialize, materialize_with_metrics

# A group is hot if it exceeds both a quarter of an average task's rows and SMALL_GROUP_ROWS.
GROUPS_PER_TASK = 4
SMALL_GROUP_ROWS = 40_000
MEASURED_SHARE = 0.02
# The task count scales with the row count to keep sort memory per task constant. Any larger group is hot.
ROWS_PER_TASK = 500_000

# Spark's maximum partition count, so the slice numbers of one period cannot overlap those of the next.
_NUM_RANGES = 2**24
_MIN_PERIOD_SENTINEL = -(2**62)

# Estimated row counts of the largest groups, by (key hash, period hash). None marks a rollup total.
GroupSizes = Counter[tuple[int | None, int | None]]

_cached_group_sizes: ContextVar[GroupSizes | None] = ContextVar(
    "group sizes", default=None
)


@dataclass(frozen=True)
class Ordering:
    """A sort specification: partition by `keys` and sort ascending by `order`, nulls first."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The full sort key: the key columns followed by the order columns."""
        return [*self.keys, *self.order]

    def parts(self, df: DataFrame) -> list[str]:
        """Return the window partition columns: the keys, plus `slice` if `df` is sliced."""
        return [*self.keys, "slice"] if is_sliced(df) else list(self.keys)

    def window(self, df: DataFrame, *tiebreakers: Column | str) -> WindowSpec:
        """Return the ordered window partitioned by `parts`."""
        return Window.partitionBy(*self.parts(df)).orderBy(*self.order, *tiebreakers)


def is_sliced(df: DataFrame) -> bool:
    """Return whether any key may be sliced: `slice` exists and its metadata does not mark it as all null."""
    return "slice" in df.columns and not df.schema["slice"].metadata.get("is_all_null")


def materialize_if_sliced(df: DataFrame) -> DataFrame:
    """Materialize `df` if it is sliced, so that each operator's boundary correction does not recompute it."""
    return materialize(df) if is_sliced(df) else df


def split_unsliced_and_sliced(df: DataFrame, ordering: Ordering) -> list[DataFrame]:
    """Return the rows of unsliced keys and, if `df` is sliced, the materialized rows of sliced keys.

    Once separated, the unsliced rows can be grouped by key after a window without another shuffle.
    """
    if not is_sliced(df):
        return [df]
    stored, counts = materialize_with_metrics(
        df, whole=count_if(isnull("slice")), cut=count("slice")
    )
    subsets = {
        "whole": stored.filter(isnull("slice")).drop("slice"),
        "cut": stored.filter(isnotnull("slice")),
    }
    return [_spread(subset, ordering, counts[name]) for name, subset in subsets.items()]


def measured_rows(sliced: DataFrame) -> float:
    """Return the row count estimated during slicing, or 0 if the input was small."""
    return sliced.schema["slice"].metadata.get("measured_rows", 0)


def repartition_for_size(df: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Repartition by `keys` if `size` rows need more than one task. No key may be hot."""
    num_partitions = _estimate_num_partitions(df, size)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_like(
    df: DataFrame, sliced: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` using the size estimate of `sliced`, for derived data that may be just as large."""
    return repartition_for_size(df, keys, measured_rows(sliced))


def scaled_parallelism(df: DataFrame, size: float) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle parallelism to `size` rows for actions inside it.

    Unlike `repartition_for_size`, this handles hot keys: partial aggregation and skew join splitting still apply.
    """
    num_partitions = _estimate_num_partitions(df, size)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return changed_settings(df.sparkSession, settings if num_partitions else {})


def materialize_if_large(df: DataFrame, size: float) -> DataFrame:
    """Materialize `df` under `scaled_parallelism`, unless its `size` input rows fit in one task."""
    with scaled_parallelism(df, size):
        return materialize(df) if _estimate_num_partitions(df, size) else df


@contextmanager
def noting_sizes() -> Iterator[GroupSizes]:
    """Accumulate group sizes of tables sliced by the same keys in this context, to avoid sampling their union."""
    sizes = GroupSizes()
    token = _cached_group_sizes.set(sizes)
    try:
        yield sizes
    finally:
        _cached_group_sizes.reset(token)


def has_hot_periods(df: DataFrame, sizes: GroupSizes) -> bool:
    """Return whether any single (key, period) group in `sizes` is hot."""
    _, _, hot_periods = _find_hot_groups(df, sizes)
    return bool(hot_periods)


def slice_hot_keys(
    df: DataFrame,
    ordering: Ordering,
    period: Column,
    like: DataFrame | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda hot_rows: hot_rows,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Split hot keys into slices. Rows with equal sort keys stay together, so `deduplicate` must collapse large ties.

    `period` is an integer that is non-decreasing in the sort order. `df` is scanned multiple times. If that
    is expensive, pass a cheaper DataFrame to sample as `like`, such as the unfiltered source of `df`.
    Precomputed `sizes` skip the sampling, and `df` is then scanned only once unless there are hot periods.
    """
    return _assign_slices(df, ordering, period, like or df, deduplicate, sizes)


def slice_and_deduplicate(
    df: DataFrame,
    ordering: Ordering,
    period: Column,
    prefer: Sequence[Column | str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Slice as in `slice_hot_keys` and deduplicate on the sort key, keeping the first row by `prefer`.

    Deduplication reuses the shuffle and sort that the sequence operators already need. Only hot
    periods, which may consist entirely of duplicates, are deduplicated map-side first.
    """

    def deduplicate(hot_rows: DataFrame) -> DataFrame:
        return (
            deduplicate_by_key(hot_rows, ordering.columns, prefer)
            if prefer
            else hot_rows.dropDuplicates(ordering.columns)
        )

    sliced = _assign_slices(df, ordering, period, like or df, deduplicate)
    window = ordering.window(sliced, *prefer)
    is_first = row_number().over(window) == 1
    for name in ordering.order:
        is_first |= ~col(name).eqNullSafe(lag(name).over(window))
    return (
        sliced.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
    )


def _estimate_num_partitions(df: DataFrame, size: float) -> int | None:
    """Return the partition count for sorting `size` rows, or None if the input is small enough to leave to Spark.

    AQE only coalesces partitions, and does so by compressed size, a fraction of the memory a sort needs.
    """
    min_partitions = math.ceil(size / ROWS_PER_TASK)
    return (
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def _spread(df: DataFrame, ordering: Ordering, size: float) -> DataFrame:
    """Repartition for `size` rows by the window's partition columns, so the window needs no extra shuffle."""
    return repartition_for_size(df, ordering.parts(df), size)


def _assign_slices(
    df: DataFrame,
    ordering: Ordering,
    period: Column,
    like: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    key = xxhash64(*ordering.keys)
    key_and_period = xxhash64(*ordering.keys, period)
    if sizes is None:
        sizes = _estimate_group_sizes(like, key, key_and_period)
    size, hot_keys, hot_periods = _find_hot_groups(df, sizes)
    if not hot_keys:
        null_slice = (
            lit(None)
            .cast("long")
            .alias("slice", metadata={"is_all_null": True, "measured_rows": size})
        )
        return _spread(df.drop("slice"), ordering, size).select("*", null_slice)
    base_slice = coalesce(period.cast("long") * _NUM_RANGES, lit(_MIN_PERIOD_SENTINEL))
    sliced = df.withColumn("slice", when(key.isin(hot_keys), base_slice))
    sliced = sliced.withMetadata("slice", {"measured_rows": size})
    if not hot_periods:
        return _spread(sliced, ordering, size)

    # Materialize to pin the range boundaries: Spark would resample them each time it planned the shuffle.
    is_hot_period = key_and_period.isin(hot_periods)
    hot_rows = deduplicate(sliced.filter(is_hot_period))
    num_partitions = _estimate_num_partitions(df, size)
    partitioned = hot_rows.repartitionByRange(
        *([num_partitions] if num_partitions else []), *ordering.columns
    )
    range_sliced = materialize(
        partitioned.withColumn("slice", col("slice") + spark_partition_id())
    )
    return _spread(
        sliced.filter(~is_hot_period).unionByName(range_sliced), ordering, size
    )


def _estimate_group_sizes(
    df: DataFrame, key: Column, key_and_period: Column
) -> GroupSizes:
    """Estimate the sizes of the largest groups, collecting as many as could exceed the hot threshold.

    Sizes are estimated from a sample. They affect only the execution plan, never the results.
    """
    max_hot_groups = GROUPS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample = df.sample(MEASURED_SHARE, seed=0).select(
        key.alias("key"), key_and_period.alias("period")
    )
    counts = sample.rollup("key", "period").agg(
        (count("*") / MEASURED_SHARE).alias("size")
    )
    by_size = counts.filter(col("size") > SMALL_GROUP_ROWS).orderBy(desc("size"))
    largest = by_size.take(2 * max_hot_groups + 1)
    if len(largest) > 2 * max_hot_groups and largest[-1].size > ROWS_PER_TASK:
        largest = by_size.take(2 * math.ceil(largest[0].size / ROWS_PER_TASK) + 1)
    sizes = GroupSizes({(group.key, group.period): group.size for group in largest})
    if (cached_sizes := _cached_group_sizes.get()) is not None:
        cached_sizes.update(sizes)
    return sizes


def _find_hot_groups(
    df: DataFrame, sizes: GroupSizes
) -> tuple[float, list[int], list[int]]:
    """Return the estimated row count, the hot key hashes and the hot period hashes."""
    total = sizes[None, None]
    threshold = min(
        total / (GROUPS_PER_TASK * get_shuffle_partitions(df.sparkSession)),
        ROWS_PER_TASK,
    )
    hot_groups = [
        (key, period)
        for (key, period), size in sizes.items()
        if key is not None and size > threshold
    ]
    return (
        total,
        sorted({key for key, _ in hot_groups}),
        [period for _, period in hot_groups if period is not None],
    )
