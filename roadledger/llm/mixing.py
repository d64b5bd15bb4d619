"""Mix sources to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in a seeded order, once per epoch, and the resulting stream is split into
blocks. Slots in the mix are allocated to sources by highest Sainte-Lague quotient, and each contiguous range of
slots is an output shard. Every shard, and every prefix of shards, therefore has whole-block quotas close to the
weights. A source fills its slots epoch by epoch, with each epoch's blocks in a seeded order.
If a target is too small to approximate with whole blocks, the stream is truncated to it and ends in a partial block.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadledger.llm.apportionment import allocate_capped_shares, sainte_lague
from roadledger.llm.arrays import sizes_to_offsets, repeat_indices
from roadledger.llm.documents import KEY, join_results, select_with_key
from roadledger.llm.expressions import split_words
from roadledger.llm.offsets import hash_chunk, with_offset
from roadledger.llm.texts import SPACED_WORDS, Texts, text_chunk_slices
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import local_table

MAX_SOURCES = 100_000
BLOCKS_PER_SMALLEST_TARGET = 100
MAX_SHRUNK_BLOCKS = 2**20
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
SHUFFLING_PRIME = 2**61 - 1
SOURCE_SCHEMA = (
    "party int, source string, source_size long, target double, stream_size long"
)


class MixPlan(NamedTuple):
    """The plan for building a mixed corpus.

    - `sizes`: per document, its key, `size` in words, and its source's `source_size` and `target`.
    - `quotas`: the number of `blocks` per `shard` and `source`.
    - `pieces`: per `shard` and `slot`, the key, `first_word` and word count (`taken`) of each document slice.
    """

    block_words: int
    sizes: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def _collect_sources(sources: DataFrame) -> list[Row]:
    """Collect one row per source in code point order, nulls last. Weights are set per source, so few are expected."""
    rows = sources.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES} sources; group them first."
        )
    return rows


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign a repeating pattern of weights to the sources in code point order, nulls last."""
    return dict(
        zip(
            (
                row["source"]
                for row in _collect_sources(docs.select("source").distinct())
            ),
            cycle(pattern),
        )
    )


def _block_size(targets: Sequence[Fraction], largest: int) -> int:
    """Choose a block size small enough to approximate the smallest target without creating too many blocks."""
    preferred_size = min(filter(None, targets), default=0) // BLOCKS_PER_SMALLEST_TARGET
    return min(
        largest, max(preferred_size, math.ceil(sum(targets) / MAX_SHRUNK_BLOCKS), 1)
    )


def _allocate_blocks(
    targets: Sequence[Fraction], caps: Sequence[int], block_words: int
) -> tuple[list[int], list[int]]:
    """Return each source's stream size in words and its number of blocks in the mix.

    Streams with a small target are truncated to it and used in full. The others are apportioned whole blocks.
    """
    votes = [
        target if target >= BLOCKS_PER_SMALLEST_TARGET * block_words else Fraction(0)
        for target in targets
    ]
    stream_sizes = [
        cap if vote else round(target)
        for vote, target, cap in zip(votes, targets, caps, strict=True)
    ]
    max_blocks = [-(-words // block_words) for words in stream_sizes]
    allocated = sainte_lague(round(sum(votes) / block_words), votes, max_blocks)
    return stream_sizes, [
        n if vote else limit
        for vote, n, limit in zip(votes, allocated, max_blocks, strict=True)
    ]


def _compute_quotas(
    spark: SparkSession,
    house: int,
    per_shard: int,
    votes: list[Fraction],
    caps: list[int],
) -> DataFrame:
    """Apportion a total of `house` blocks by `shard` and `party` (source index), weighted by `votes`.

    Each row has the source's `blocks` in that shard, its count in earlier shards (`before`) and its `first_slot`.
    """

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot_bounds = shard * per_shard, min((shard + 1) * per_shard, house)
            before, after = (
                np.array(sainte_lague(num_slots, votes, caps))
                for num_slots in slot_bounds
            )
            blocks = after - before
            source_ids = np.arange(len(votes), dtype=np.int32)
            columns = [
                np.full(len(source_ids), shard),
                source_ids,
                blocks,
                before,
                sizes_to_offsets(blocks)[:-1],
            ]
            yield pa.record_batch(
                columns, ["shard", "party", "blocks", "before", "first_slot"]
            ).filter(blocks > 0)

    num_shards = math.ceil(house / per_shard)
    shards = spark.range(
        0, num_shards, 1, max(min(num_shards, get_shuffle_partitions(spark)), 1)
    )
    return shards.mapInArrow(
        apportion, "shard long, party int, blocks long, before long, first_slot long"
    )


def _select_blocks(quotas: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a `block` from the source's stream to each `shard` and `slot`. A trailing partial block stays last."""
    slots = quotas.select(
        "*", explode(expr("sequence(before, before + blocks - 1)")).alias("turn")
    )
    slots = slots.withColumn("epoch", expr(f"turn * {block_words} DIV source_size"))
    index = col("turn")
    low, high = (
        expr(f"((epoch + {delta}) * source_size + {block_words - 1}) DIV {block_words}")
        for delta in (0, 1)
    )
    high = least(high, expr(f"stream_size DIV {block_words}"))
    permuted = index.cast("decimal(18, 0)") * SHUFFLING_PRIME + xxhash64(
        lit(seed), "source", "epoch"
    )
    block = when(index < high, low + pmod(permuted, high - low).cast("long")).otherwise(
        index
    )
    return slots.select(
        "party",
        block.alias("block"),
        "shard",
        expr("first_slot + turn - before AS slot"),
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split documents into one slice per `block` of their source's stream, for each reachable epoch."""
    last_epoch = least(
        floor((col("target") + block_words) / col("source_size")) + 1,
        lit(max_epochs - 1),
    )
    copies = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0).cast("long"), last_epoch))
    )
    copies = copies.withColumn("start", expr("epoch * source_size + offset")).filter(
        "start < stream_size"
    )
    copies = copies.withColumn("size", least("size", expr("stream_size - start")))
    blocks = expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    block_offset = col("block") * block_words - col("start")
    first = greatest(block_offset, lit(0))
    end = least(block_offset + block_words, "size")
    slices = copies.withColumn("block", explode(blocks))
    return slices.select(
        *KEY, "party", "block", first.alias("first_word"), (end - first).alias("taken")
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the corpus word count from documents with a `source` column.

    The total is divided among sources by weight, with each target capped at `max_epochs` times the source's size.
    A null source is treated like any other. Empty texts and sources with no weight or words contribute nothing.
    No word is used more than `max_epochs` times, so an exhausted source's last block may be partial. Blocks shrink
    below `block_words` if small sources require it, until there are `MAX_SHRUNK_BLOCKS`. A target that still has
    fewer than `BLOCKS_PER_SMALLEST_TARGET` blocks is met to the nearest word with a trailing partial block.
    The plan depends on the seed, not on row order.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("Weights cannot be negative.")
    spark = docs.sparkSession
    size = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes = materialize(
        select_with_key(docs, "source").select(*KEY, "source", size).distinct()
    )
    stats = _collect_sources(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("words"), count("*").alias("documents")
        )
    )
    caps = [max_epochs * row["words"] for row in stats]
    total_words = Fraction(fraction) * sum(row["words"] for row in stats)
    targets = allocate_capped_shares(
        total_words, [Fraction(weights.get(row["source"], 0)) for row in stats], caps
    )
    block_words = _block_size(targets, block_words)
    stream_sizes, block_counts = _allocate_blocks(targets, caps, block_words)
    rows = [
        (i, row["source"], row["words"], float(targets[i]), stream_sizes[i])
        for i, row in enumerate(stats)
    ]
    sources = broadcast(local_table(spark, rows, StructType.fromDDL(SOURCE_SCHEMA)))

    quotas = _compute_quotas(
        spark, sum(block_counts), blocks_per_shard, targets, block_counts
    ).join(sources, "party")
    sizes = doc_sizes.join(
        sources.withColumnRenamed("source", "name"), expr("source <=> name")
    )
    hashed = sizes.filter("size > 0").withColumn("draw", xxhash64(lit(seed), *KEY))
    chunk = hash_chunk("draw", max((row["documents"] for row in stats), default=0))
    slices = _split_into_blocks(
        with_offset(hashed, "size", ["party"], ["draw", *KEY], chunk),
        block_words,
        max_epochs,
    )
    # Force a sort-merge join: the planner estimates the block count from the shard count and would broadcast.
    pieces = slices.join(
        _select_blocks(quotas, block_words, seed).hint("merge"), ["party", "block"]
    )
    return MixPlan(
        block_words,
        sizes.select(*KEY, "size", "source_size", "target"),
        quotas.select("shard", "source", "blocks"),
        pieces.select(*KEY, "shard", "slot", "first_word", "taken"),
    )


def with_mix_usage(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add `size`, `source_size`, `target` and `taken` (the document's word count in the mix, including repeats)."""
    usage = plan.pieces.groupBy(*KEY).agg(F.sum("taken").alias("taken"))
    return join_results(
        docs, plan.sizes.join(usage, KEY, "left").fillna(0, ["taken"]), "source"
    )


def _slice_texts(column: pa.Array, pieces: pa.ListArray) -> pa.Array:
    texts = Texts.of(column)
    flat = pieces.flatten()
    counts = pieces.value_lengths().to_numpy()
    in_word, is_start = texts.token_masks(SPACED_WORDS)
    word_starts = np.flatnonzero(is_start)
    word_ends = np.flatnonzero(in_word & np.append((is_start | ~in_word)[1:], True))
    first = (
        np.searchsorted(word_starts, texts.bounds)[repeat_indices(counts)]
        + flat.field("first_word").to_numpy()
    )
    spans = zip(
        word_starts[first],
        word_ends[first + flat.field("taken").to_numpy() - 1] + 1,
        strict=True,
    )
    sliced_texts = pa.array(
        [texts.data[start:end].tobytes() for start, end in spans], pa.binary()
    )
    with_text = pa.StructArray.from_arrays(
        [*flat.flatten(), sliced_texts], [*flat.type.names, "text"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(counts).astype(np.int32), with_text
    )


def build_mixed_corpus(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mixed corpus: one row per document slice in a block, with `text` trimmed to that slice.

    Adds `shard`, `slot`, `first_word` and `taken`. A document appears once per block and epoch containing part of it.
    """
    fields = ["shard", "slot", "first_word", "taken"]

    @arrow_udf(
        "array<struct<shard: long, slot: long, first_word: long, taken: long, text: binary>>"
    )
    def slice_texts(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _slice_texts(texts[part], pieces[part])
                for part in text_chunk_slices(texts, 2**21)
            ]
        )

    # Store the pieces in `taken`, which is overwritten anyway, to avoid needing a temporary column name.
    pieces_by_doc = plan.pieces.groupBy(*KEY).agg(
        collect_list(struct(*fields)).alias("taken")
    )
    df = join_results(docs, pieces_by_doc, "source", how="inner", once=True)
    df = df.withColumn(
        "taken", explode_outer(slice_texts(col("text").cast("binary"), "taken"))
    )
    piece = col("taken")
    return df.withColumns(
        {"text": piece["text"].cast("string"), **{name: piece[name] for name in fields}}
    )
