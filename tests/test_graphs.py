"""Tests comparing graph and proximity operators with brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from roadledger.operators.graphs import (
    connected_components,
    page_rank,
    shortest_distances,
)
from roadledger.operators.proximity import find_nearby_pairs, with_cluster
from tests.building import create_df, collect_sorted_rows


def collect_components(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return set(map(frozenset, components.values()))


def compute_reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def spots():
    """Return points near the antimeridian, the North Pole and (0, 0), plus dense clusters about 100 m apart."""
    rng = random.Random(5)
    points = [
        (rng.uniform(9.995, 10.005), (rng.uniform(-0.005, 0.005) + 360) % 360 - 180)
        for _ in range(80)
    ]
    points += [(rng.uniform(89.996, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (rng.uniform(-0.006, 0.006), rng.uniform(-0.006, 0.006)) for _ in range(120)
    ]
    lat = 40.0
    for step in range(10):
        lat += 0.00094 + step * 0.00002
        points += [
            (lat + rng.uniform(0, 0.00015), 5 + rng.uniform(0, 0.0006))
            for _ in range(40)
        ]
    return points + points[:10]


def test_connected_components_handles_long_chains_across_batches(settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(600), 600)),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
    ]
    edges += [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(180)]
    rng.shuffle(edges)
    node_labels = collect_sorted_rows(
        connected_components(create_df("a long, b long", [*edges, (9_999, 9_999)]))
    )
    assert collect_components(node_labels) == compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_page_rank_handles_dangling_nodes_and_cycles():
    edges = [
        (0, 1, 3.0),
        (1, 0, 1.0),
        (1, 2, 1.0),
        (3, 4, 2.0),
        (4, 3, 5.0),
        (5, 3, 1.0),
        (5, 5, 1.0),
    ]
    adjacency = np.zeros((6, 6))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T,
        np.full(6, 0.15 / 6),
    )
    scores = collect_sorted_rows(
        page_rank(create_df("source long, target long, weight double", edges))
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-7)


def test_shortest_distances_minimize_weight_rather_than_hop_count():
    chain = [(a, b, 1.0) for a, b in pairwise(range(15))]
    edges = create_df(
        "source long, target long, weight double",
        [*chain, (0, 14, 50.0), (0, 9, 7.5), (99, 0, 1.0)],
    )
    distances = dict(
        collect_sorted_rows(shortest_distances(edges, create_df("node long", [(0,)])))
    )
    assert distances == {node: node if node < 9 else node - 1.5 for node in range(15)}


def test_nearby_pairs_match_brute_force_including_pole_and_antimeridian(spots):
    points = create_df(
        "k int, id int, latitude double, longitude double",
        [(n % 2, n, *point) for n, point in enumerate(spots)],
    )
    id_pairs = combinations(range(len(spots)), 2)
    expected = [
        (a, b)
        for a, b in id_pairs
        if a % 2 == b % 2 and haversine_km(spots[a], spots[b]) <= 0.2
    ]
    assert (
        collect_sorted_rows(find_nearby_pairs(points, ["k"], "id", 0.2), "a", "b")
        == expected
    )


@pytest.mark.parametrize("comparisons", [4, 4_096])
def test_clusters_match_connected_components_of_nearby_points(spots, comparisons):
    points = create_df(
        "id int, latitude double, longitude double",
        [(n, *point) for n, point in enumerate(spots)],
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(spots)), 2)
        if haversine_km(spots[a], spots[b]) <= 0.1
    ]
    cluster_labels = collect_sorted_rows(
        with_cluster(points, 0.1, comparisons), "id", "cluster"
    )
    assert len(cluster_labels) == len(spots)
    assert collect_components(cluster_labels) == compute_reference_components(
        range(len(spots)), edges
    )
