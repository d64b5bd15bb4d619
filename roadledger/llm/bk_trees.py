"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays.

A tree is an array of fingerprints, root first, and an array of their incoming edges. An edge is encoded as
`parent * NUM_DISTANCES + distance`, where `parent` is an index within the tree and `distance` is the Hamming
distance to that parent. The root's edge is -1. Edges are sorted, so children in a distance range are contiguous.
"""

from collections.abc import Iterator

import numpy as np

from roadledger.llm.arrays import (
    sizes_to_offsets,
    repeat_indices,
    chunk_slices,
    concat_ranges,
)

NUM_DISTANCES = 65
VISIT_BATCH_SIZE = 2**17


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the number of differing bits, element-wise."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(
    fingerprints: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree from each non-empty list of fingerprints and return the concatenated nodes and edges.

    All fingerprints are inserted together, level by level. When several share an edge, the first becomes the child.
    """
    tree_ids = repeat_indices(sizes)
    roots = sizes_to_offsets(sizes)[:-1]
    parent = roots[tree_ids]
    distance = np.zeros(len(tree_ids), np.int64)
    levels = [roots]
    pending = np.delete(np.arange(len(tree_ids)), roots)
    parent_in_level = tree_ids[pending]
    while pending.size:
        distance[pending] = hamming_distance(
            fingerprints[pending], fingerprints[parent[pending]]
        )
        edge_keys = parent_in_level * NUM_DISTANCES + distance[pending]
        _, first_idx, edge_ids = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        levels.append(pending[first_idx])
        pending = np.delete(pending, first_idx)
        parent_in_level = np.delete(edge_ids, first_idx)
        parent[pending] = levels[-1][parent_in_level]

    level_order = np.concatenate(levels)
    order = level_order[np.argsort(tree_ids[level_order], kind="stable")]
    edges = (np.argsort(order)[parent] - roots[tree_ids]) * NUM_DISTANCES + distance
    edges[roots] = -1
    return fingerprints[order], edges[order].astype(np.int32)


def search_trees(
    nodes: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree and yield batches of (query, match) pairs within `radius`, excluding exact matches.

    By the triangle inequality, a query at distance d from a node only needs to follow the edges from
    d - radius to d + radius. The search is depth-first to bound memory use in dense clusters.
    """
    roots = sizes_to_offsets(sizes)[:-1]
    # Doubling the keys lets each root take an odd key just before its own edges, which no range lookup matches.
    keys = 2 * (edges + np.repeat(roots, sizes) * NUM_DISTANCES) + (edges < 0)
    stack = [(queries, roots[tree_ids], np.ones(len(queries), np.int64))]
    while stack:
        query, start, count = stack.pop()
        query, node = np.repeat(query, count), concat_ranges(start, count)
        distance = hamming_distance(query, nodes[node])
        is_match = (distance <= radius) & (distance > 0)
        yield query[is_match], nodes[node[is_match]]

        start = np.searchsorted(
            keys, 2 * (node * NUM_DISTANCES + np.maximum(distance - radius, 0))
        )
        count = (
            np.searchsorted(
                keys,
                2 * (node * NUM_DISTANCES + np.minimum(distance + radius, 64)),
                "right",
            )
            - start
        )
        query, start, count = query[count > 0], start[count > 0], count[count > 0]
        stack += [
            (query[batch], start[batch], count[batch])
            for batch in chunk_slices(count, VISIT_BATCH_SIZE)
        ]
