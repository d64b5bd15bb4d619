"""Near-duplicate document detection using SimHash fingerprints indexed in sharded BK-trees."""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    getbit,
    lit,
    nullif,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadledger.llm.arrays import sizes_to_offsets, repeat_indices, chunk_slices
from roadledger.llm.bk_trees import VISIT_BATCH_SIZE, build_trees, search_trees
from roadledger.llm.documents import KEY, MISSING_ID, join_results, select_with_key
from roadledger.operators.graphs import connected_components
from roadledger.operators.joins import broadcast_within, lookup_join
from roadledger.operators.kernels import reduce_to_stars
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
SHARD_SIZE = 128
TREE_SIZE = 1024
TREES_PER_SHARD = 32
FOREST_BROADCAST_BYTES = 32 * 2**20


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[begin : begin + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    Shingles are space-joined word n-grams with A-Z lowercased. A text with fewer than `shingle_words` words
    is a single shingle, and a text with no words hashes to 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def shard_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within Hamming distance `radius` match under at least one.

    The 64 bits are split into blocks, of which at most `radius` can differ (Manku, Jain and Das Sarma, 2007).
    More blocks give wider masks but more of them, so this uses the fewest blocks that keep shards small.
    """
    required_bits = math.log2(max(count / SHARD_SIZE, 1))
    block_counts = range(radius + 1, radius + 5)
    num_blocks = next(
        (n for n in block_counts if 64 * (n - radius) / n >= required_bits),
        block_counts[-1],
    )
    block_subsets = combinations(range(num_blocks), num_blocks - radius)
    masks = (
        sum(1 << bit for bit in range(64) if bit % num_blocks in subset)
        for subset in block_subsets
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["nodes"].value_lengths().to_numpy()
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        tree_arrays = build_trees(batch["nodes"].flatten().to_numpy(), sizes)
        nodes, edges = (
            pa.ListArray.from_arrays(offsets, values) for values in tree_arrays
        )
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "tree": batch["tree"],
                "nodes": nodes,
                "edges": edges,
            }
        )


def _subshards(radius: int) -> Column:
    """Split a shard's `varying` bits into new blocks and return the fingerprint's subshard id for each block."""
    varying_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit("varying", bit) == 1
    )

    def hash_block(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % (radius + 1) == block
        )
        return xxhash64(
            "shard",
            block,
            transform(block_bits, lambda bit: getbit("fingerprint", bit)),
        )

    return transform(sequence(lit(0), lit(radius)), hash_block)


def _build_forest(fingerprints: DataFrame, count: int, radius: int) -> DataFrame:
    """Build the BK-trees, one per row. Each fingerprint is in one shard per mask; large shards have several trees.

    A shard that would need too many trees, such as a large cluster of near-duplicates, is resharded the same
    way. Each pass leaves fewer varying bits, so the loop terminates after a few passes.
    """
    masks = shard_masks(count, radius)
    num_shards = lit(count // SHARD_SIZE + 1).cast("long")
    fingerprint = col("fingerprint")
    shard_ids = [
        i * num_shards + pmod(xxhash64(fingerprint.bitwiseAND(m)), num_shards)
        for i, m in enumerate(masks)
    ]
    members = fingerprints.select(
        fingerprint, explode(array(*shard_ids)).alias("shard")
    )
    assigned = []
    num_trees = ceil(F.count("*") / TREE_SIZE)
    varying_mask = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))
    overflows = (
        (num_trees > TREES_PER_SHARD) & (bit_count(varying_mask) > radius)
    ).alias("overflows")
    while True:
        shard_stats = members.groupBy("shard").agg(
            num_trees.alias("trees"), varying_mask.alias("varying"), overflows
        )
        large_shards, metrics = materialize_with_metrics(
            shard_stats.filter("trees > 1"), overflowing=count_if("overflows")
        )
        with_stats = lookup_join(members, large_shards, ["shard"])
        assigned.append(with_stats.filter("overflows IS NOT TRUE"))
        if not metrics["overflowing"]:
            break
        subshard = explode(_subshards(radius)).alias("shard")
        members = materialize(
            with_stats.filter("overflows").select(fingerprint, subshard)
        )

    tree_id = pmod(xxhash64(fingerprint), coalesce("trees", lit(1))).alias("tree")
    nodes = sort_array(collect_list(fingerprint)).alias("nodes")
    nodes_by_tree = (
        reduce(DataFrame.union, assigned).groupBy("shard", tree_id).agg(nodes)
    )
    return nodes_by_tree.mapInArrow(
        _build_tree_batches,
        "shard long, tree long, nodes array<long>, edges array<int>",
    )


def _contract_to_stars(
    edges: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to star graphs with the same connected components."""
    a, b = map(np.concatenate, zip(*edges, strict=True))
    stars = next(
        reduce_to_stars([pa.record_batch({"a": a, "b": b, "a_rank": a, "b_rank": b})])
    )
    return stars["a"].to_numpy(), stars["b"].to_numpy()


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its probes, incrementally contracting matches to stars to avoid emitting all pairs."""
    for batch in batches:
        for chunk in chunk_slices(
            batch["probes"].value_lengths().to_numpy(), VISIT_BATCH_SIZE // 4
        ):
            rows = batch[chunk]
            nodes, edges, probes = (
                rows[name].flatten().to_numpy() for name in ("nodes", "edges", "probes")
            )
            tree_sizes, probe_counts = (
                rows[name].value_lengths().to_numpy() for name in ("nodes", "probes")
            )
            buffer, num_buffered = [], 0
            for matches in search_trees(
                nodes, edges, tree_sizes, probes, repeat_indices(probe_counts), radius
            ):
                buffer.append(matches)
                num_buffered += len(matches[0])
                if num_buffered > VISIT_BATCH_SIZE:
                    buffer = [_contract_to_stars(buffer)]
                    num_buffered = 0
            yield pa.record_batch(list(_contract_to_stars(buffer)), names=["a", "b"])


def link_fingerprints(
    fingerprints: DataFrame,
    count: int,
    radius: int,
    broadcast_bytes: int = FOREST_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `radius` bits.

    `fingerprints` holds `count` distinct fingerprints. The trees are broadcast if their estimated size is at
    most `broadcast_bytes`. Otherwise, the same join shuffles each tree only to the task that holds its probes.
    Each tree's fingerprints probe that tree and the earlier trees in its shard, which spreads the work for a
    skewed shard across many tasks.
    """
    estimated_bytes = coalesce(F.sum(size("nodes") * 13 + 128), lit(0))
    forest, metrics = materialize_with_metrics(
        _build_forest(fingerprints, count, radius), size=estimated_bytes
    )
    target_tree = explode(sequence(lit(0).cast("long"), "tree")).alias("tree")
    probes = forest.select("shard", target_tree, col("nodes").alias("probes"))
    repartitioned = probes.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "shard", "tree"
    )
    joined = repartitioned.join(
        broadcast_within(forest, metrics["size"], broadcast_bytes), ["shard", "tree"]
    )
    return joined.mapInArrow(partial(_probe_trees, radius=radius), "a long, b long")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and `fingerprint`, and the key of the `first` document in its cluster."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        select_with_key(docs).select(*KEY, fingerprint).distinct()
    )
    fingerprints, count = materialize_with_count(
        hashed_docs.groupBy("fingerprint").agg(F.min(struct(*KEY)).alias("first"))
    )
    edges = materialize(link_fingerprints(fingerprints, count, max_distance))
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(
        hashed_docs,
        lookup_join(labelled.drop("first"), representatives, ["component"]),
        ["fingerprint"],
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add each document's `fingerprint` (see `simhash`) and `component_id`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and is null only if no document in it has an id. Empty and null
    texts have fingerprint 0, so they cluster together. Each distinct fingerprint is searched only once.
    """
    component_id = nullif(col("first.id"), lit(MISSING_ID)).alias("component_id")
    return join_results(
        docs,
        _cluster_documents(docs, shingle_words, max_distance).select(
            *KEY, "fingerprint", component_id
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the first document, from each cluster (see `near_duplicate_groups`)."""
    representatives = _cluster_documents(docs, shingle_words, max_distance).filter(
        col("first") == struct(*KEY)
    )
    return join_results(docs, representatives.select(*KEY), how="left_semi", once=True)
