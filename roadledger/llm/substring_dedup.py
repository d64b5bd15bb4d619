"""Exact substring deduplication using a suffix sort that is range-partitioned with sampled splitters.

1. Suffixes whose anchor (see `suffix_buckets`) is unique in the corpus cannot start a repeat and are pruned.
2. Splitters sampled from the remaining suffixes partition them into buckets by their bytes from the anchor
   onward. Buckets are therefore not ranges of the plain suffix order, but equal windows are still adjacent.
   For a very large corpus, each bucket is then partitioned a second time.
3. Each bucket is sorted with multikey quicksort and compared with the last suffix of the previous bucket.

Hashes are used only for pruning. Every removal is verified by comparing the actual bytes.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.llm import suffix_buckets
from roadledger.llm.documents import KEY, join_results, document_key, select_with_key
from roadledger.llm.expressions import (
    bind,
    collect_merged_spans,
    spans_or_empty,
    total_span_length,
)
from roadledger.llm.suffix_buckets import (
    ANCHOR_SCHEMA,
    PIECE_SCHEMA,
    SAMPLE_SCHEMA,
    WINDOWS_SCHEMA,
    WindowShape,
)
from roadledger.operators.joins import broadcast_if_small
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

ANCHOR_BYTES = 24
SUFFIXES_PER_SORT = 2**19
MAX_BUCKETS = 2**14
SAMPLES_PER_BUCKET = 16
SORT_BATCHES_PER_CHUNK = 16


def _find_candidate_spans(docs: DataFrame, shape: WindowShape) -> DataFrame:
    """Return, per document, the `spans` of start positions of windows whose anchor occurs more than once."""
    full_texts = select_with_key(docs).select(
        *KEY, lit(0).alias("begin"), col("text").cast("binary")
    )
    anchors = full_texts.mapInArrow(
        partial(suffix_buckets.list_anchors, shape=shape), ANCHOR_SCHEMA
    )
    partition_keys = [col("anchor"), when(isnull("anchor"), xxhash64(*KEY))]
    with_counts = anchors.withColumn(
        "sightings", count("*").over(Window.partitionBy(*partition_keys))
    )
    candidates = with_counts.filter("anchor IS NULL OR sightings > 1").withColumn(
        "end", expr("begin + windows")
    )
    return candidates.groupBy(*KEY).agg(collect_merged_spans().alias("spans"))


def _extract_excerpts(
    docs: DataFrame, start_spans: DataFrame, shape: WindowShape
) -> DataFrame:
    """Return the `begin` offset of each span of window starts and the bytes that its windows cover."""

    def slice_spans(data: Column) -> Column:
        def to_excerpt(span: Column) -> Column:
            covered = substring(
                data, span["begin"] + 1, span["end"] - span["begin"] + shape.length - 1
            )
            return struct(span["begin"].alias("begin"), covered.alias("text"))

        return transform("spans", to_excerpt)

    # Select the same columns as the final join so that both joins share one shuffle of the texts.
    joined = join_results(docs.select("doc_id", "text"), start_spans, how="inner")
    excerpts = joined.select(
        *document_key(), bind(col("text").cast("binary"), slice_spans).alias("excerpts")
    )
    return excerpts.select(*KEY, inline_outer("excerpts"))


def _sample_window_starts(spans: DataFrame, suffixes: int, buckets: int) -> DataFrame:
    """Explode each [`begin`, `end`) span of window starts into one row per sampled position, stored in `at`."""
    stride = lit(math.ceil(max(suffixes, 1) / (buckets * SAMPLES_PER_BUCKET))).cast(
        "long"
    )
    first = col("begin") + pmod(xxhash64(*KEY, "begin"), stride)
    return spans.withColumn(
        "at", explode(when(first < col("end"), sequence(first, col("end") - 1, stride)))
    )


def _replicate_splitters(splitters: DataFrame, num_parts: int) -> DataFrame:
    """Copy each splitter (the last suffix of a bucket) into the next bucket as a piece.

    A window with an earlier occurrence in another bucket must equal that splitter, so a single comparison
    across the bucket boundary is enough.
    """
    return splitters.withColumn("bucket", col("bucket") * num_parts + col("part")).drop(
        "order_key", "part"
    )


def _partition_windows(
    docs: DataFrame,
    candidates: DataFrame,
    suffixes: int,
    buckets: int,
    shape: WindowShape,
) -> DataFrame:
    """Partition candidate windows into bucketed pieces. Sample size scales with bucket count, not corpus size."""
    window = struct(
        col("at").cast("int").alias("begin"), (col("at") + 1).cast("int").alias("end")
    )
    sampled_starts = _sample_window_starts(
        candidates.select(*KEY, inline("spans")), suffixes, buckets
    )
    start_spans = broadcast_if_small(
        sampled_starts.groupBy(*KEY).agg(collect_list(window).alias("spans"))
    )
    windows = (
        _extract_excerpts(docs, start_spans, shape)
        .distinct()
        .withColumn("bucket", lit(0).cast("long"))
    )
    sample = windows.mapInArrow(
        partial(suffix_buckets.key_samples, shape=shape), SAMPLE_SCHEMA
    )
    splitters = suffix_buckets.choose_splitters(sample.toArrow(), buckets)

    assign_buckets = partial(
        suffix_buckets.route_pieces,
        shape=shape,
        keys=splitters["order_key"].to_pylist(),
    )
    pieces = _extract_excerpts(docs, candidates, shape).mapInArrow(
        assign_buckets, PIECE_SCHEMA
    )
    return (
        pieces.union(
            _replicate_splitters(docs.sparkSession.createDataFrame(splitters), buckets)
        )
        if splitters
        else pieces
    )


def _split_buckets(
    pieces: DataFrame, suffixes: int, buckets: int, num_parts: int, shape: WindowShape
) -> DataFrame:
    """Subpartition each bucket by its own splitters, which are sent only to the tasks holding its chunks."""

    def choose_bucket_splitters(sample: pa.Table) -> pa.Table:
        return suffix_buckets.choose_splitters(sample, num_parts)

    def route_chunk(group_key: tuple, chunk: pa.Table, splitters: pa.Table) -> pa.Table:
        keys = sorted(splitters["order_key"].to_pylist())
        first_bucket = group_key[0].as_py() * num_parts
        routed = list(
            suffix_buckets.route_pieces(chunk.to_batches(), shape, keys, first_bucket)
        )
        return (
            pa.Table.from_batches(routed) if routed else chunk.drop_columns("portion")
        )

    materialized = materialize(pieces)
    bucketed = materialized.filter(isnotnull("bucket"))
    sampled_starts = _sample_window_starts(
        bucketed.withColumn("end", expr("begin + windows")),
        suffixes,
        buckets * num_parts,
    )
    text = substring("text", expr("int(at - begin) + 1"), shape.length).alias("text")
    windows = sampled_starts.select(
        *KEY, "bucket", col("at").cast("int").alias("begin"), text
    )
    sample = windows.mapInArrow(
        partial(suffix_buckets.key_samples, shape=shape), SAMPLE_SCHEMA
    )
    bucket_splitters = materialize(
        sample.groupBy("bucket").applyInArrow(
            choose_bucket_splitters, f"{SAMPLE_SCHEMA}, part long"
        )
    )

    num_chunks = lit(math.ceil(num_parts / SORT_BATCHES_PER_CHUNK))
    chunks = bucketed.withColumn(
        "portion", pmod(F.hash(*KEY, "begin"), num_chunks)
    ).groupBy("bucket", "portion")
    chunk_splitters = bucket_splitters.select(
        "bucket",
        "order_key",
        explode(sequence(lit(0), num_chunks - 1)).alias("portion"),
    )
    rebucketed = chunks.cogroup(
        chunk_splitters.groupBy("bucket", "portion")
    ).applyInArrow(route_chunk, PIECE_SCHEMA)
    return rebucketed.union(_replicate_splitters(bucket_splitters, num_parts)).union(
        materialized.filter(isnull("bucket"))
    )


def _find_repeated_spans(docs: DataFrame, shape: WindowShape) -> DataFrame:
    """Return the key and the `removed` byte spans of each document that contains a repeated substring."""
    with releasing_shuffles(docs.sparkSession):
        candidates, metrics = materialize_with_metrics(
            _find_candidate_spans(docs, shape),
            suffixes=sum_or_zero(total_span_length("spans")),
        )
    suffixes = metrics["suffixes"]
    num_sorts = max(
        math.ceil(suffixes / SUFFIXES_PER_SORT),
        get_shuffle_partitions(docs.sparkSession),
    )
    # Cap the bucket count because the first-level splitters are sent to every task.
    buckets = min(num_sorts, MAX_BUCKETS)
    pieces = _partition_windows(docs, candidates, suffixes, buckets, shape)
    if num_sorts > buckets:
        pieces = _split_buckets(
            pieces, suffixes, buckets, math.ceil(num_sorts / buckets), shape
        )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return suffix_buckets.find_repeated_windows(bucket, shape)

    group_key = coalesce("bucket", -1 - pmod(xxhash64(*KEY), lit(num_sorts)))
    repeats = (
        pieces.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(find_bucket_repeats, WINDOWS_SCHEMA)
    )
    byte_spans = repeats.withColumn(
        "end", col("begin") + col("windows") + (shape.length - 1)
    )
    return byte_spans.groupBy(*KEY).agg(collect_merged_spans().alias("removed"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given sorted byte spans from `data`."""
    begins = concat(array(lit(0)), spans["end"])
    ends = concat(spans["begin"], array(length(data)))
    # array_join only accepts strings. The casts preserve the bytes, even where a span splits a character.
    gaps = zip_with(
        begins,
        ends,
        lambda begin, end: substring(data, begin + 1, end - begin).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink a byte span to exclude partially covered UTF-8 characters."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = (offset + step * direction for step in range(4))
        return coalesce(
            *(
                when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            ),
            offset,
        )

    return struct(
        find_boundary(span["begin"], 1).alias("begin"),
        find_boundary(span["end"], -1).alias("end"),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Add `removed`, the maximal half-open spans of repeated UTF-8 bytes, and `kept`, the remaining bytes.

    A byte is removed if it is in a substring of length `min_bytes` that also starts earlier, in a previous
    document or the same one, including overlapping occurrences. Substrings never cross documents and are
    matched against the original input. A span may split a character, so `kept` is binary. Texts that are null,
    empty or shorter than `min_bytes` have nothing removed. `docs` is read several times, so it should be
    materialized.

    `anchor_bytes` does not affect the result. Longer anchors prune more suffixes but produce smaller pieces.
    """
    if not 8 <= anchor_bytes <= min_bytes:
        raise ValueError("anchor_bytes must be from 8 to min_bytes.")
    with_spans = join_results(
        docs, _find_repeated_spans(docs, WindowShape(min_bytes, anchor_bytes))
    )
    removed = spans_or_empty("removed")
    data = coalesce("text", lit("")).cast("binary")
    return with_spans.withColumns(
        {
            "removed": removed,
            "kept": bind(data, lambda value: _remove_spans(value, removed)),
        }
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `remove_repeated_substrings` from `text` and add them as `removed`.

    A character is removed only if all its bytes are covered, so the text stays valid UTF-8 for downstream
    operators. A fully duplicated text becomes empty, and a null text stays null.
    """

    def remove_trimmed_spans(data: Column) -> Column:
        return _remove_spans(
            data,
            transform("removed", lambda span: _trim_to_char_boundaries(data, span)),
        )

    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    with_spans = join_results(
        docs,
        _find_repeated_spans(
            docs, WindowShape(min_bytes, min(ANCHOR_BYTES, min_bytes))
        ),
    )
    text = when(
        isnotnull("text"),
        bind(col("text").cast("binary"), remove_trimmed_spans).cast("string"),
    )
    return with_spans.withColumn("removed", spans_or_empty("removed")).withColumn(
        "text", text
    )
