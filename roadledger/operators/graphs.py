"""Iterative graph algorithms implemented with joins and aggregations.

Each runs to convergence, with no iteration limit, and checkpoints its intermediate results to shared
storage.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.operators.joins import broadcast_if_small, lookup_join
from roadledger.operators.kernels import reduce_to_stars
from roadledger.sources.scratch import IterationCheckpointer, materialize

RANK_STEPS_PER_PASS = 9
HOPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another by an edge (`a`, `b`) with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    lowest-ranked neighbour, which shrinks the graph by a constant factor regardless of its diameter.
    Each task first reduces its own edges to star graphs, like a map-side combine before a shuffle.
    """
    a, b = col("a"), col("b")
    mappings: list[DataFrame] = []
    checkpointer = IterationCheckpointer()
    while True:
        rank = {endpoint: xxhash64(lit(len(mappings)), endpoint) for endpoint in "ab"}
        ranked = edges.filter(a != b).select(
            a, b, rank["a"].alias("a_rank"), rank["b"].alias("b_rank")
        )
        reduced = ranked.mapInArrow(reduce_to_stars, ranked.select(a, b).schema)
        star_edges, metrics = checkpointer.store(reduced, remaining=count("*"))
        if not metrics["remaining"]:
            break
        lowest = least(
            *(
                struct(rank[endpoint].alias("rank"), col(endpoint).alias("node"))
                for endpoint in "ab"
            )
        )
        candidates = star_edges.select(
            explode(array(a, b)).alias("node"), lowest.alias("offer")
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(
                    F.min("offer")["node"].alias("component")
                )
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(star_edges, mappings[-1], "a"), mappings[-1], "b"
        ).distinct()

    if not mappings:
        return star_edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: _relabel_nodes(mapping, acc, "component"),
        reversed(mappings),
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in `node_col` with its mapped component, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(node_col, "_into"), [node_col])
    return joined.withColumn(node_col, coalesce("_into", node_col)).drop("_into")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to each node so that its value carries over to the next iteration."""
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    self_loops = nodes.select("node", "node", lit(0.0))
    return broadcast_if_small(
        edges.select("source", "target", "weight").union(self_loops)
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from directed edges (`source`, `target`, positive `weight`).

    Dangling nodes teleport to any node. That only scales all scores uniformly, so the iteration omits
    it and normalises at the end. It stops once a step changes the scores by at most `tolerance` of the total.
    Extrapolating after each pass halves the number of steps.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("_outgoing"))
    damped_weight = damping * col("weight") / col("_outgoing")
    links = _with_self_loops(
        lookup_join(edges, out_weights, ["source"], "inner").withColumn(
            "weight", damped_weight
        )
    )

    # Within a pass, the scores from each step are kept in a separate column.
    score_cols = [f"score_{step}" for step in range(RANK_STEPS_PER_PASS + 1)]
    join_condition = expr("node <=> source")
    target_node = col("target").alias("node")
    history_aggs = [
        expr(f"max(if(source = target, {name}, NULL)) AS {name}") for name in score_cols
    ]
    step_aggs = [
        expr(f"sum({old} * weight) + {1 - damping}D AS {new}")
        for old, new in pairwise(score_cols)
    ]
    deltas = [f"({new} - {old})" for old, new in pairwise(score_cols)]
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(deltas, 2)
    )
    metric_exprs = {
        "total": sum_or_zero(score_cols[-1]),
        "moved": sum_or_zero(F.abs(expr(deltas[-1]))),
        "products": expr(f"array({products})"),
    }

    scores = links.groupBy(target_node).agg(lit(1.0).alias(score_cols[0]))
    min_residual = math.inf
    checkpointer = IterationCheckpointer()
    while True:
        for i, step_agg in enumerate(step_aggs):
            scores = (
                scores.join(links, join_condition)
                .groupBy(target_node)
                .agg(*history_aggs[: i + 1], step_agg)
            )
        scores, metrics = checkpointer.store(scores, **metric_exprs)
        score = col(score_cols[-1])
        if metrics["moved"] <= tolerance * metrics["total"]:
            return scores.select(
                "node", try_divide(score, lit(metrics["total"])).alias("score")
            )
        # Plain iteration always converges, so extrapolate only while that converges faster.
        if metrics["moved"] < min_residual * damping ** len(step_aggs):
            min_residual, weights = metrics["moved"], _extrapolation_weights(
                metrics["products"], len(step_aggs)
            )
            score = sum(
                col(name) * weight
                for name, weight in zip(score_cols[1:], weights, strict=True)
            )
        scores = scores.select("node", score.alias(score_cols[0]))


def _extrapolation_weights(products: list[float], num_steps: int) -> list[float]:
    """Compute reduced rank extrapolation weights, which minimise the residual, from the deltas' dot products."""
    gram = np.zeros((num_steps, num_steps))
    upper_indices = np.triu_indices(num_steps)
    gram[upper_indices] = gram.T[upper_indices] = products
    weights = np.linalg.lstsq(gram, np.ones(num_steps))[0]
    return (weights / weights.sum()).tolist()


def shortest_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the `distance` from the nearest origin to each reachable `node`.

    Edges have a `source`, a `target` and a non-negative `weight`; each origin must be a `node` of some edge.
    Uses Bellman-Ford, relaxing only the edges of nodes whose distance improved in the previous step.
    """
    links = _with_self_loops(edges)
    distance = col("distance")
    is_self_loop = col("source") == col("target")
    join_condition = col("node").eqNullSafe(col("source")) & (
        is_self_loop | col("improved")
    )
    min_dist = F.min(distance + col("weight"))
    aggs = min_dist.alias("distance"), (
        ~min_dist.eqNullSafe(F.min(when(is_self_loop, distance)))
    ).alias("improved")

    distances = origins.select(
        "node", lit(0.0).alias("distance"), lit(True).alias("improved")
    )
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(HOPS_PER_PASS):
            distances = (
                distances.join(links, join_condition)
                .groupBy(col("target").alias("node"))
                .agg(*aggs)
            )
        distances, metrics = checkpointer.store(
            distances, improving=count_if("improved")
        )
        if not metrics["improving"]:
            return distances.drop("improved")
