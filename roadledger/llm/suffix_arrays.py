"""Distributed suffix array and longest common prefix (LCP) array for finding repeats across symbol sequences.

The input has one row per symbol: the document key, the zero-based `position` in the document, and the `symbol`
as a struct of two 64-bit hashes, `high` and `low`. A symbol that occurs only once cannot be part of a repeat,
so it is dropped and terminates the preceding suffixes, like the end of a document.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    rank,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadledger.llm.documents import KEY, KEY_SCHEMA
from roadledger.llm.offsets import hash_chunk, with_offset
from roadledger.operators.joins import lookup_join
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

POSITION_KEY = [*KEY, "position"]
BLOCK_SUFFIXES = 2**17
BLOCKS_PER_MERGE = 256
SMALL_TIE_THRESHOLD = 512


class _Pass(NamedTuple):
    """Suffixes ranked by their first `depth` symbols. `total` counts all; `ties` counts those without a final rank."""

    suffixes: DataFrame
    depth: int
    total: int
    ties: int
    largest_tie: int

    @classmethod
    def stored(cls, suffixes: DataFrame, depth: int) -> "_Pass":
        """Flag suffixes that are still `tied` or newly `settled`, and materialize the result to shared storage."""
        still_tied = col("tied") & (col("size") > 1) & (col("length") >= depth)
        flagged = suffixes.withColumns(
            {"tied": still_tied, "settled": col("tied") & ~still_tied}
        )
        max_tie_size = coalesce(F.max(when(col("tied"), col("size"))), lit(0))
        materialized, metrics = materialize_with_metrics(
            flagged, total=F.count("*"), ties=count_if("tied"), largest_tie=max_tie_size
        )
        return cls(materialized, depth, **metrics)


def _rank_symbols(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by their first symbol, returning each one's `length`, `rank` and tie group `size`."""
    repeated, count = materialize_with_count(
        symbols.groupBy("symbol").agg(F.count("*").alias("size")).filter("size > 1")
    )
    ranked = with_offset(
        repeated, "size", [], ["symbol"], hash_chunk("symbol.high", count)
    )
    occurrences = lookup_join(symbols, ranked, ["symbol"], "inner")
    desc_window = Window.partitionBy(*KEY).orderBy(desc("position"))
    next_pos = col("position") + 1
    with_stops = occurrences.withColumn(
        "stop", when(~lag("position").over(desc_window).eqNullSafe(next_pos), next_pos)
    )
    length = F.min("stop").over(desc_window) - col("position")
    return with_stops.select(
        *POSITION_KEY,
        length.alias("length"),
        col("offset").alias("rank"),
        "size",
        lit(0).alias("agreed"),
    )


def _split_by_window(paired: DataFrame) -> DataFrame:
    """Add each suffix's `offset` within its tie group, ordered by `next`, and the `size` of its new tie group.

    Each tie group is sorted in one task. Settled suffixes need no sorting, so their partition key is salted
    to spread them across tasks even when they share a rank.
    """
    tie_window = Window.partitionBy(
        "rank", when(~col("tied"), xxhash64(*POSITION_KEY))
    ).orderBy("next")
    offset = rank().over(tie_window) - 1
    return paired.withColumns(
        {"offset": offset, "size": F.count("*").over(tie_window) - offset}
    )


def _split_by_counts(paired: DataFrame, total: int) -> DataFrame:
    """Split tie groups like `_split_by_window`, but scale to any size by sorting only subgroup counts, in chunks."""
    subgroup_counts = paired.groupBy("rank", "next").agg(F.count("*").alias("size"))
    offsets = with_offset(
        subgroup_counts,
        "size",
        ["rank"],
        ["next"],
        expr(f"next DIV {math.isqrt(total) + 1}"),
    )
    return lookup_join(paired.drop("size"), offsets, ["rank", "next"], "inner")


def _prefix_doubling_step(last: _Pass, total: int) -> DataFrame:
    """Refine ranks from the first `depth` symbols to the first `2 * depth`, for documents that still have ties.

    A rank is the number of smaller suffixes, so a settled rank never changes. When a rank does change, `agreed`
    records that the suffix shares at least `depth` but fewer than `2 * depth` symbols with its predecessor in
    the suffix array. A tie group is skewed if it exceeds a block or the average load per task. Skew affects
    only the query plan, never the ranks.
    """
    doc_window = Window.partitionBy(*KEY)
    depth = last.depth
    next_rank = when(
        col("length") > depth, lead("rank", depth).over(doc_window.orderBy("position"))
    )
    new_columns = {
        "next": when(col("tied"), next_rank),
        "active": F.max("tied").over(doc_window),
    }
    paired = (
        last.suffixes.withColumns(new_columns)
        .filter("active")
        .fillna(-1, ["next"])
        .drop("active")
    )

    skew_threshold = min(
        max(
            last.ties // get_shuffle_partitions(paired.sparkSession),
            SMALL_TIE_THRESHOLD,
        ),
        BLOCK_SUFFIXES,
    )
    is_skewed = col("tied") & (col("size") > skew_threshold)
    refined = _split_by_window(paired.filter(~is_skewed))
    if last.largest_tie > skew_threshold:
        refined = refined.unionByName(_split_by_counts(paired.filter(is_skewed), total))
    offset = col("offset")
    updates = {
        "rank": col("rank") + offset,
        "agreed": when(offset > 0, depth).otherwise(col("agreed")),
    }
    return refined.withColumns(updates).drop("next", "offset")


def build_suffix_array(symbols: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Build the suffix array by prefix doubling (Manber and Myers, 1993).

    Return the array, the single-symbol ranks and the suffix count. Equal suffixes share a `rank`. Doubling
    continues until no more ties can be broken, regardless of repeat length.
    """
    first = _Pass.stored(_rank_symbols(symbols).withColumn("tied", lit(True)), depth=1)
    passes = [first]
    while (last := passes[-1]).ties:
        passes.append(
            _Pass.stored(_prefix_doubling_step(last, first.total), 2 * last.depth)
        )
    settled = reduce(DataFrame.unionByName, (p.suffixes for p in passes)).filter(
        "settled"
    )
    return (
        settled.select(*POSITION_KEY, "length", "rank", "agreed"),
        first.suffixes.select(*POSITION_KEY, "rank"),
        first.total,
    )


def compute_lcp(entries: DataFrame, symbol_ranks: DataFrame) -> DataFrame:
    """Return each distinct suffix's `rank` and its `lcp` with the preceding suffix, omitting zero LCPs.

    If two adjacent suffixes are still adjacent after advancing one position, their LCP is one more than that of
    the advanced pair. Symbols are therefore compared only at the end of such a chain, and only beyond the
    prefix already matched by prefix doubling.
    """
    predecessors = entries.select(
        (col("rank") + col("size")).alias("rank"),
        *(col(name).alias(f"other_{name}") for name in POSITION_KEY),
    )
    pairs = (
        entries.filter("agreed > 0")
        .join(predecessors, "rank")
        .withColumn("shift", expr("other_position - position"))
    )
    alignment_key = [*KEY, "other_id", "other_digest", "shift"]
    desc_window = Window.partitionBy(*alignment_key).orderBy(desc("position"))
    position = col("position")
    min_lcp = col("agreed")
    is_chain_end = ~lag(position).over(desc_window).eqNullSafe(position + 1)
    steps = when(is_chain_end, sequence(min_lcp, 2 * min_lcp - 1)).otherwise(
        array(lit(0))
    )
    probes = (
        pairs.withColumn("steps", steps)
        .withColumn("step", explode("steps"))
        .drop("steps")
    )
    probes = probes.withColumns(
        {"at": position + col("step"), "other_at": col("other_position") + col("step")}
    )
    for prefix in ("", "other_"):
        columns = [f"{prefix}{name}" for name in (*KEY, "at", "letter")]
        probes = probes.join(symbol_ranks.toDF(*columns), columns[:-1], "left")

    is_mismatch = ~coalesce(col("letter") == col("other_letter"), lit(False))
    mismatches = probes.groupBy("rank", *alignment_key, position).agg(
        F.min(when(is_mismatch, col("at"))).alias("stop")
    )
    return mismatches.select(
        "rank", (F.min("stop").over(desc_window) - position).alias("lcp")
    )


def _lcp_with_earlier_suffix(corpus_order: list[int], lcps: list[int]) -> list[int]:
    """Return each suffix's LCP with the nearest suffix to its left that starts earlier in the corpus.

    The stack holds the earliest suffix and the depth of each LCP interval that is still open.
    """
    match_lengths, stack = [], []
    for order, depth in zip(corpus_order, lcps, strict=True):
        while stack and stack[-1][0] > order:
            depth = min(depth, stack.pop()[1])
        match_lengths.append(depth if stack else 0)
        stack.append((order, depth))
    return match_lengths


def _close_intervals(block: pa.Table) -> pa.Table:
    """Update the longest match length, `copied`, from the LCP intervals within one block of the suffix array.

    A suffix stays `open` if it is the earliest in an interval that reaches a block boundary. It then represents
    that interval in the next, larger block, with its `lcp` taken against the previous open suffix.
    """
    block = block.sort_by("rank")
    corpus_order = np.argsort(
        np.lexsort([block[name].to_numpy() for name in reversed(POSITION_KEY)])
    ).tolist()
    lcps = block["lcp"].to_numpy()
    reverse_lcps = np.append(lcps[1:], np.iinfo(np.int32).max)[::-1]
    lengths_by_side = (
        _lcp_with_earlier_suffix(corpus_order, lcps.tolist()),
        _lcp_with_earlier_suffix(corpus_order[::-1], reverse_lcps.tolist())[::-1],
    )
    match_lengths = np.maximum(*lengths_by_side)
    is_open = (
        np.maximum(
            np.minimum.accumulate(lcps), np.minimum.accumulate(reverse_lcps)[::-1]
        )
        > match_lengths
    )
    merged_lcps = lcps.copy()
    merged_lcps[is_open] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    match_lengths = np.maximum(match_lengths, block["copied"].to_numpy()).astype(
        np.int32
    )
    return pa.table(
        {
            **{n: block[n] for n in (*POSITION_KEY, "rank")},
            "lcp": merged_lcps,
            "copied": match_lengths,
            "open": is_open,
        }
    )


def find_longest_previous_matches(symbols: DataFrame) -> DataFrame:
    """Return the start positions of sequences that also occur earlier, with the longest match length as `copied`."""
    suffix_array, symbol_ranks, total = build_suffix_array(symbols)
    earliest = F.min(struct(*POSITION_KEY, "agreed")).alias("first")
    entries = materialize(
        suffix_array.groupBy("rank")
        .agg(F.count("*").alias("size"), earliest)
        .select("*", "first.*")
    )
    duplicates = suffix_array.join(entries, POSITION_KEY, "left_anti").select(
        *POSITION_KEY, col("length").alias("copied")
    )

    lcps = entries.join(
        compute_lcp(entries.drop("first"), symbol_ranks), "rank", "left"
    )
    pending = lcps.select(
        *POSITION_KEY,
        "rank",
        coalesce("lcp", lit(0)).alias("lcp"),
        lit(0).alias("copied"),
    )
    schema = f"{KEY_SCHEMA}, position int, rank long, lcp int, copied int, open boolean"
    block_size = min(
        total // get_shuffle_partitions(symbols.sparkSession) + 1, BLOCK_SUFFIXES
    )
    matches = [duplicates]
    while True:
        blocks = pending.withColumn("block", expr(f"rank DIV {block_size}")).groupBy(
            "block"
        )
        processed = materialize(blocks.applyInArrow(_close_intervals, schema))
        matches.append(
            processed.filter(~col("open") | lit(block_size >= total)).select(
                *duplicates.columns
            )
        )
        if block_size >= total:
            return reduce(DataFrame.unionByName, matches).filter("copied > 0")
        pending = processed.filter("open").drop("open")
        block_size = block_size * BLOCKS_PER_MERGE
