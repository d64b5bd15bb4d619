"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from roadledger.operators.joins import (
    broadcast_within,
    lookup_join,
    estimate_size_bytes,
)
from roadledger.operators.slices import scaled_parallelism, repartition_for_size
from roadledger.sources.scratch import materialize, materialize_with_metrics

MAX_VALUES_PER_GROUP = 200_000

# Each pass splits the current range into this many quantile buckets. It keeps the median's bucket plus
# one on either side, a margin of ten times the maximum rank error of the approximate quantiles.
_QUANTILE_STEPS = 1_000
_PERCENTILE_ACCURACY = 10 * _QUANTILE_STEPS
_NARROWING_FACTOR = _QUANTILE_STEPS // 5


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    alias: str,
    value: Column,
    *aggregates: Column,
    values_per_group: int = MAX_VALUES_PER_GROUP,
    row_count: int = 0,
) -> DataFrame:
    """Group rows by the keys and compute the given aggregates and the exact median of `value`.

    Spark's `median` holds all distinct values of a group in one task. For groups with more than
    `values_per_group` values, tight bounds around the median are therefore computed first. Clamping the
    values to those bounds preserves the median and leaves few distinct values. `df` is read at
    least twice, so materialize it if it is expensive to compute.

    Pass `row_count` if the number of groups grows with the input and values are rarely null. The
    smaller groups are then repartitioned by key, with a partition count based on `row_count`.
    """
    values = df.select(*keys, value.alias("_value")).filter(col("_value").isNotNull())
    large_groups = (
        values.groupBy(*keys)
        .agg(
            count("*").alias("_count"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .filter(col("_count") > values_per_group)
    )
    with scaled_parallelism(df, row_count):
        bounds, metrics = materialize_with_metrics(
            large_groups,
            largest=F.max("_count"),
            size=estimate_size_bytes(large_groups),
        )
        if not (remaining_values := metrics["largest"]):
            return (
                repartition_for_size(df, keys, row_count)
                .groupBy(*keys)
                .agg(*aggregates, F.median(value).alias(alias))
            )
        bounds = broadcast_within(bounds, metrics["size"])
        while remaining_values > values_per_group:
            bounds = broadcast_within(
                materialize(_narrow_median_bounds(values, bounds, keys)),
                metrics["size"],
            )
            remaining_values //= _NARROWING_FACTOR
    df = lookup_join(df, bounds, keys, nulls_match=True)
    median = F.median(
        when(value.isNotNull(), least(greatest(value, col("_low")), col("_high")))
    ).alias(alias)
    if not row_count:
        return df.groupBy(*keys).agg(*aggregates, median)
    small_groups = (
        repartition_for_size(df.filter(isnull("_count")), keys, row_count)
        .groupBy(*keys)
        .agg(*aggregates, median)
    )
    return small_groups.union(
        df.filter(isnotnull("_count")).groupBy(*keys).agg(*aggregates, median)
    )


def _narrow_median_bounds(
    values: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value = col("_value")
    low = col("_low")
    high = col("_high")
    value_in_bounds = when((value > low) & (value < high), value)
    fractions = expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    quantiles = (
        lookup_join(values, bounds, keys, "inner", nulls_match=True)
        .groupBy(*bounds.columns)
        .agg(
            count_if(value <= low).alias("_below"),
            count(value_in_bounds).alias("_inside"),
            percentile_approx(value_in_bounds, fractions, _PERCENTILE_ACCURACY).alias(
                "_marks"
            ),
        )
    )

    def get_quantile_position(rank_offset: int) -> Column:
        rank = col("_count") / 2 + rank_offset - col("_below")
        return (
            least(greatest(try_divide(rank, "_inside"), lit(0.0)), lit(1.0))
            * _QUANTILE_STEPS
        )

    return quantiles.select(
        *keys,
        "_count",
        coalesce(
            get("_marks", (floor(get_quantile_position(-2)) - 1).cast("int")), low
        ).alias("_low"),
        coalesce(
            get("_marks", (ceil(get_quantile_position(2)) + 1).cast("int")), high
        ).alias("_high"),
    )
