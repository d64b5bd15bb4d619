"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import materialize_with_count, materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 2**20
ROWS_PER_BLOCK = 512


def estimate_size_bytes(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate giving an upper bound on the in-memory size of all or matching rows, for `broadcast_within`."""
    row_bytes = octet_length(to_json(struct(*df.columns))) + 64
    return coalesce(
        F.sum(row_bytes if condition is None else when(condition, row_bytes)), lit(0)
    )


def broadcast_within(
    df: DataFrame, size_bytes: int, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the limit; otherwise joins fall back to a shuffle."""
    return broadcast(df) if size_bytes <= limit else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its estimated size is within the limit."""
    materialized, metrics = materialize_with_metrics(df, size=estimate_size_bytes(df))
    return broadcast_within(materialized, metrics["size"], limit)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come straight from a shuffle
    and nothing downstream relies on the join's partitioning. A table that was just grouped by the same keys
    prevents that. The null-safe comparison reshuffles both sides, so the split always applies.
    """
    if not nulls_match:
        for key in keys:
            lookup_df = lookup_df.filter(col(key).isNotNull())
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def block_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    A hot key can have a small input and still produce a huge output, which AQE does not detect.
    Its right rows are salted into blocks and its left rows are replicated to every block. `right` is read twice.
    """

    def inner_join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        return left_df.join(right_df if may_broadcast else right_df.hint("merge"), on)

    block_count = ceil(count("*") / rows_per_block).alias("_blocks")
    hot_keys, hot_key_count = materialize_with_count(
        right.groupBy(*keys).agg(block_count).filter("_blocks > 1")
    )
    if not hot_key_count:
        return inner_join(left, right, list(keys))

    num_salts = coalesce("_blocks", lit(1))
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # An explicit partition count prevents AQE from coalescing the blocks again.
        salted = (
            lookup_join(df, hot_keys, keys).withColumn("_block", salt).drop("_blocks")
        )
        return salted.repartition(num_partitions, *keys, "_block")

    replicated_left = add_salt(
        left, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    salted_right = add_salt(right, pmod(xxhash64(*right.columns), num_salts))
    return inner_join(replicated_left, salted_right, [*keys, "_block"]).drop("_block")
