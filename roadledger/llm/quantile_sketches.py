"""Mergeable quantile sketches stored as plain tables.

A sketch counts values in buckets whose bounds grow geometrically (DDSketch; Masson, Rim and Lee, 2019).
Its size depends only on the range of the values, and merging sums the bucket counts. Results are therefore
independent of partitioning, and sketches of separate corpora can be stored and merged later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    exp,
    floor,
    lit,
    log,
    when,
)

RELATIVE_ERROR = 0.002
SMALLEST_VALUE = 1e-6

_LOG_STEP = 2 * math.log1p(RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` of non-null values per group and `bucket`. Values below `SMALLEST_VALUE` count as zero."""
    bucket = when(
        col(value_col) >= SMALLEST_VALUE, floor(log(value_col) / _LOG_STEP + 0.5)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by summing their bucket counts within each group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def bucket_value() -> Column:
    """Return the representative value of a sketch's `bucket`."""
    return coalesce(exp(col("bucket") * _LOG_STEP), lit(0.0))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and the named quantiles, accurate to within `RELATIVE_ERROR`."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(window.orderBy(asc_nulls_first("bucket"))) / F.sum(
        "count"
    ).over(window)
    value = bucket_value()
    estimates = (
        F.min(when(col("reached") >= q, value)).alias(name)
        for name, q in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *estimates)
    )
