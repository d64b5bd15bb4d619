"""Detect benchmark contamination in training documents using a positional inverted index."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    inline,
    octet_length,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadledger.llm.documents import KEY, join_results
from roadledger.llm.expressions import (
    collect_merged_spans,
    spans_or_empty,
    total_span_length,
)
from roadledger.llm.offsets import hash_chunk, with_offset
from roadledger.llm.phrase_index import (
    MATCH_SCHEMA,
    Phrases,
    build_index,
    search_segments,
)
from roadledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from roadledger.sources.tables import empty_table

ITEM_BLOCK_BYTES = 2**21


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for windows of the items (`item_id`, `text`), returning half-open spans of word positions.

    Items are sent to tasks in blocks smaller than `block_bytes` plus one item. The index is scanned once per block.
    """
    distinct_items = (
        items.select(col("item_id").cast("string"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    size_and_hash = {
        "size": octet_length(concat_ws(" ", "item_id", "text")),
        "draw": xxhash64("item_id", "text"),
    }
    sized_items, item_count = materialize_with_count(
        distinct_items.withColumns(size_and_hash)
    )
    positioned_items = with_offset(
        sized_items, "size", [], ["draw"], hash_chunk("draw", item_count)
    )
    positioned_items = positioned_items.select(
        "item_id",
        col("text").cast("binary"),
        expr(f"offset DIV {block_bytes} AS block"),
    )
    blocks, metrics = materialize_with_metrics(
        positioned_items, numbers=collect_set("block")
    )

    matches = [empty_table(index.sparkSession, StructType.fromDDL(MATCH_SCHEMA))]
    for block_id in metrics["numbers"]:
        phrases = Phrases.of(blocks.filter(col("block") == block_id).toArrow(), window)
        matches.append(
            materialize(
                index.mapInArrow(
                    partial(search_segments, phrases=phrases, slop=slop), MATCH_SCHEMA
                )
            )
        )
    return reduce(DataFrame.unionByName, matches)


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` to each document.

    A window is `window` consecutive words of an item, or the whole item if it is shorter; an item without words
    has no windows. A window matches where a document contains its words in order, with at most `slop` other
    words between them. `hit_spans` holds the merged word spans of the matches and `n_hit` their total length.
    `item_ids` holds the distinct ids of the matched items, sorted as strings. An item with a null id still
    counts as a hit but is not listed.

    Pass a stored `build_index(docs)` as `index` to check more items without tokenizing the documents again.
    """
    index = materialize(build_index(docs)) if index is None else index
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    hits = (
        find_passages(index, items, window, slop)
        .groupBy(*KEY)
        .agg(collect_merged_spans().alias("hit_spans"), item_ids)
    )
    spans = spans_or_empty("hit_spans")
    columns = {
        "hit_spans": spans,
        "n_hit": total_span_length(spans),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": size(spans) > 0,
    }
    return join_results(
        docs,
        index.select(inline("documents"))
        .distinct()
        .join(hits, KEY, "left")
        .withColumns(columns),
    )
