"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def with_offset(
    df: DataFrame,
    size_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Add `offset`: the sum of `size_col` over the preceding rows in the same group.

    Group keys must be non-null, and `chunk` must be non-decreasing in the sort order. One window sums within
    each chunk and another sums the chunk totals, so with n rows in sqrt(n) chunks, no window partition holds
    much more than sqrt(n) rows.
    """

    def sum_preceding(
        value_col: str, keys: Sequence[str], ordering: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - col(value_col)

    chunked = df.withColumn("_chunk", chunk)
    keys = [*group_cols, "_chunk"]
    chunk_totals = chunked.groupBy(*keys).agg(F.sum(size_col).alias("_total"))
    bases = chunk_totals.select(
        *keys, sum_preceding("_total", group_cols, ["_chunk"]).alias("_base")
    )
    offsets = chunked.withColumn("offset", sum_preceding(size_col, keys, order_cols))
    return (
        offsets.join(bases, keys)
        .withColumn("offset", col("offset") + col("_base"))
        .drop("_chunk", "_base")
    )


def hash_chunk(hash_col: str, num_rows: int) -> Column:
    """Return a chunk ID for rows ordered by a 64-bit hash: enough leading bits for about sqrt(num_rows) chunks."""
    return shiftright(hash_col, 64 - max(1, num_rows.bit_length() // 2))
