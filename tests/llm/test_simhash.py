from functools import reduce
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from roadledger.llm import simhash
from roadledger.llm.bk_trees import (
    NUM_DISTANCES,
    build_trees,
    hamming_distance,
    search_trees,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(count, seed):
    """Generate clustered fingerprints by flipping a few random bits in previously generated ones."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63 + 12345]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            reduce(
                lambda acc, bit: acc ^ 1 << bit, bits_to_flip, rng.choice(fingerprints)
            )
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints_by_tree = [
        make_clustered_fingerprints(300, 1),
        make_clustered_fingerprints(3, 2)[:1],
        make_clustered_fingerprints(80, 3),
    ]
    sizes = np.array([len(fingerprints) for fingerprints in fingerprints_by_tree])
    nodes, edges = build_trees(np.concatenate(fingerprints_by_tree), sizes)
    parents, distances = np.divmod(edges[1 : sizes[0]], NUM_DISTANCES)
    assert (hamming_distance(nodes[1 : sizes[0]], nodes[parents]) == distances).all()
    for tree_id, fingerprints in enumerate(fingerprints_by_tree):
        matches = search_trees(
            nodes,
            edges,
            sizes,
            fingerprints,
            np.full(len(fingerprints), tree_id),
            radius,
        )
        pairs = {
            (a, b)
            for probes, hits in matches
            for a, b in zip(probes.tolist(), hits.tolist(), strict=True)
            if a < b
        }
        assert pairs == set(find_near_pairs(fingerprints.tolist(), radius))


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_any_three_bit_flips_leave_a_shard_key_unchanged(count):
    masks = simhash.shard_masks(count, 3)
    assert all(
        any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)
        for a, b, c in combinations(range(64), 3)
    )


@pytest.mark.parametrize(("broadcast_bytes", "trees_per_shard"), [(0, 3), (2**20, 32)])
def test_skewed_shards_preserve_connected_components(
    spark, settings, monkeypatch, broadcast_bytes, trees_per_shard
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(simhash, "TREE_SIZE", 40)
    monkeypatch.setattr(simhash, "TREES_PER_SHARD", trees_per_shard)
    fingerprints = make_clustered_fingerprints(700, 4).tolist()
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.link_fingerprints(
        fingerprints_df, len(fingerprints), 3, broadcast_bytes
    )
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(broadcast_bytes)
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, find_near_pairs(fingerprints, 3))


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    words = generate_text("long", 1500).split()
    variants = [" ".join([*words[: 1500 - 12 * n], "changed"]) for n in range(12)]
    rows = [
        *enumerate(
            [
                *variants,
                variants[0].upper(),
                "a",
                "A  b",
                "a b",
                "É b",
                "é b",
                "a b c d",
            ]
        ),
        *make_edge_case_rows(),
    ]
    fingerprints = {row: fingerprint(row[1]) for row in rows}
    components = find_connected_components(
        fingerprints.values(), find_near_pairs(fingerprints.values(), 3)
    )
    group_members = {
        row: [
            other
            for other in fingerprints
            if fingerprints[other] in components[fingerprints[row]]
        ]
        for row in fingerprints
    }
    assert 2 < len(components[fingerprints[rows[0]]])

    actual = collect_and_check_passthrough(
        simhash.near_duplicate_groups(documents(spark, rows))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.fingerprint % 2**64 == fingerprints[row[:2]]
        assert row.component_id == group_members[row[:2]][0][0]
    deduplicated_rows = [
        row[:2]
        for row in collect_and_check_passthrough(
            simhash.drop_near_duplicates(documents(spark, rows))
        )
    ]
    assert len(deduplicated_rows) == len(set(deduplicated_rows)) and set(
        deduplicated_rows
    ) == {group[0] for group in group_members.values()}


def test_handles_empty_input(spark):
    assert (
        simhash.near_duplicate_groups(documents(spark, []))
        .select("component_id")
        .collect()
        == []
    )
