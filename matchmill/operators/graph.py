"""Graph algorithms implemented as joins and aggregations.

Joins on high-degree nodes are salted, and intermediate results are materialized to shared storage.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from matchmill.operators.skew import HotKeys, select_hot_keys_by_size, salted_join
from matchmill.sources.storage import materialize, materialize_to_table

_STEPS_PER_RUN = 8
_LAST_STEP_WEIGHTS = np.eye(_STEPS_PER_RUN)[-1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    ``edges`` must have two columns of non-null ids. The graph is contracted iteratively: each node merges
    into the node with the lowest hash among itself and its neighbours, rehashing on every iteration.
    This removes a constant fraction of the nodes regardless of topology, so even long chains need only
    O(log n) iterations, each on a smaller graph.
    """
    edges = materialize_to_table(_to_undirected_edges(edges.toDF("a", "b")))
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        sort_keys = ", ".join(
            f"struct(xxhash64({endpoint}, {len(contractions)}) AS place, {endpoint} AS id)"
            for endpoint in "ab"
        )
        leaders = materialize_to_table(
            edges.selectExpr(
                "explode(array(a, b)) AS node", f"least({sort_keys}) AS first"
            )
            .groupBy("node")
            .agg(expr("min(first).id AS leader"), count("*").alias("degree"))
        )
        contractions.append(leaders.drop("degree"))
        hot_keys = select_hot_keys_by_size(leaders.select("node", "degree"))
        for endpoint in "ab":
            edges = salted_join(
                edges,
                contractions[-1].toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                ["a", "b"],
                hot_keys,
            )
        edges = materialize_to_table(
            _to_undirected_edges(
                edges.selectExpr("new_a AS a", "new_b AS b").filter("a != b")
            )
        )

    roots = contractions.pop()
    for leaders in reversed(contractions):
        joined_df = salted_join(
            leaders, roots.toDF("leader", "root"), "leader", ["node"]
        )
        roots = joined_df.selectExpr("node", "coalesce(root, leader) AS leader")
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(roots, components, "leader", ["node"]).drop("leader")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from unique (source, target, weight) edges.

    Dangling nodes distribute their score evenly across all nodes. Since that only rescales the solution
    of ``rank = 1 + damping * inflow``, this system is iterated and normalized once at the end. The largest
    change in an iteration bounds the relative error of every rank, and normalization at most doubles it,
    so every score is within the relative ``tolerance`` of its exact value.
    """
    edges = edges.toDF("source", "target", "weight")
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 1, target, weight * 0, 0) AS (node, weight, degree)"
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"), F.sum("degree").alias("degree"))
    )
    hot_keys = select_hot_keys_by_size(nodes.select("node", "degree"))
    edges_with_outflow = _join_sources(edges, nodes.select("node", "outflow"), hot_keys)
    # Zero-weight self-loops retain nodes with no incoming edges and carry previous ranks forward.
    self_loops = nodes.selectExpr("node", "node", "0D")
    transitions = materialize(
        edges_with_outflow.selectExpr(
            "source", "target", f"{damping}D * weight / outflow AS share"
        ).union(self_loops)
    )

    ranks = nodes.selectExpr("node", "1D AS rank")
    while True:
        rank_history = materialize(_run_power_iterations(transitions, ranks, hot_keys))
        estimate = _extrapolate_ranks(rank_history)
        ranks = rank_history.selectExpr("node", f"{estimate.rank} AS rank")
        if (estimate.largest_change or 0) < tolerance / (2 + tolerance):
            return ranks.select(
                "node", (col("rank") / lit(estimate.total)).alias("score")
            )


def _join_sources(edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each edge to its source node. Without hot keys, nodes already partitioned by id are not shuffled."""
    # A shuffle hash join on the smaller node side avoids sorting the edges in every iteration.
    sources = nodes.withColumnRenamed("node", "source").hint("shuffle_hash")
    return (
        salted_join(edges, sources, "source", ["target"], hot_keys)
        if hot_keys.pieces
        else edges.join(sources, "source")
    )


def _run_power_iterations(
    transitions: DataFrame, ranks: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each node's initial rank (``rank_0``) and its rank after each iteration (``rank_1`` and so on)."""
    rank_history = ranks.toDF("node", "rank_0")
    for step in range(_STEPS_PER_RUN):
        previous_ranks = (
            expr(f"max(IF(source = target, {name}, NULL)) AS {name}")
            for name in rank_history.columns[1:]
        )
        rank_history = (
            _join_sources(transitions, rank_history, hot_keys)
            .groupBy(col("target").alias("node"))
            .agg(
                *previous_ranks,
                expr(f"1 + sum(rank_{step} * share) AS rank_{step + 1}"),
            )
        )
    return rank_history


class _RankEstimate(NamedTuple):
    """A ``rank`` SQL expression over the rank history, with its sum over all nodes and its residual norms."""

    total_change: float
    largest_change: float
    total: float
    rank: str


def _extrapolate_ranks(rank_history: DataFrame) -> _RankEstimate:
    """Apply reduced rank extrapolation: combine the iterates with weights that minimize the residual.

    This roughly halves the number of iterations. The last iterate is used instead if its residual is
    smaller, which guarantees progress.
    """
    rank_columns = rank_history.columns[1:]
    deltas = [f"({after} - {before})" for before, after in pairwise(rank_columns)]
    inner_products = rank_history.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in deltas)
    ).first()
    candidate_weights = [
        _solve_min_norm_weights(np.reshape(inner_products, (len(deltas), -1))),
        _LAST_STEP_WEIGHTS,
    ]

    def build_metrics_sql(weights: np.ndarray) -> str:
        residual = f"abs({_weighted_sum_sql(weights, deltas)})"
        return f"array(sum({residual}), max({residual}), sum({_weighted_sum_sql(weights, rank_columns[1:])}))"

    metrics = rank_history.selectExpr(
        *map(build_metrics_sql, candidate_weights)
    ).first()
    return min(
        _RankEstimate(*values, _weighted_sum_sql(weights, rank_columns[1:]))
        for weights, values in zip(candidate_weights, metrics)
    )


def _solve_min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimize the norm of a weighted sum of vectors, given their Gram matrix."""
    basis = np.eye(_STEPS_PER_RUN)[:-1] - _LAST_STEP_WEIGHTS
    coefficients, *_ = np.linalg.lstsq(
        basis @ gram_matrix @ basis.T,
        -basis @ gram_matrix @ _LAST_STEP_WEIGHTS,
        rcond=None,
    )
    return _LAST_STEP_WEIGHTS + coefficients @ basis


def _weighted_sum_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(f"{weight}D * {term}" for weight, term in zip(weights, terms))
