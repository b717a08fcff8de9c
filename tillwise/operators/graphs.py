"""Connected components and PageRank for an undirected graph stored as a DataFrame of edges."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import fits_broadcast, lookup
from tillwise.sources.storage import materialize

_STEPS_PER_CHECK = 5


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in the edges (``source``, ``target``) with a representative node of its ``component``.

    Each iteration merges every node into the lowest-priority node reachable within a partition, then drops the
    resulting self-loops. Random priorities contract any graph, including long chains, by a constant fraction per
    iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The partition count
    scales with the remaining edges, and the iteration that fits in a single partition is the last.
    """
    labels = None
    edges = edges.select("source", "target")
    for iteration in itertools.count():
        edges = materialize(edges)
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        merges = materialize(
            _compute_local_merges(
                edges.repartition(num_partitions), iteration, edges_per_task
            )
        )
        if labels is None:
            labels = merges.withColumnRenamed("merged_into", "component")
        else:
            labels = materialize(_apply_merges(labels, "component", merges))
        if num_partitions == 1:
            return labels
        contracted = _apply_merges(
            _apply_merges(edges, "source", merges), "target", merges
        ).where("source != target")
        edges = contracted.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        ).distinct()


def _apply_merges(df: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    merged = lookup(df, merges.withColumnRenamed("node", node_col), node_col, "left")
    return merged.withColumn(node_col, F.coalesce("merged_into", node_col)).drop(
        "merged_into"
    )


def _compute_local_merges(
    edges: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    def merge_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = chunk[["source", "target"]].to_numpy().ravel()
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priority = (
            chunk[["source_priority", "target_priority"]]
            .to_numpy()
            .ravel()[first_indices]
        )
        priority_order = np.argsort(priority, kind="stable")
        source, target = np.argsort(priority_order)[endpoints].reshape(-1, 2).T

        root = np.arange(len(nodes))
        while (root[source] != root[target]).any():
            np.minimum.at(
                root,
                np.maximum(root[source], root[target]),
                np.minimum(root[source], root[target]),
            )
            while (root != root[root]).any():
                root = root[root]
        root_idx = priority_order[root]
        return pd.DataFrame(
            {
                "node": nodes[priority_order],
                "reached": nodes[root_idx],
                "priority": priority[root_idx],
            }
        )

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield merge_chunk(pd.concat(buffer))
                buffer = []
        if buffer:
            yield merge_chunk(pd.concat(buffer))

    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(iteration), endpoint)
        for endpoint in ("source", "target")
    }
    return (
        edges.withColumns(priorities)
        .mapInPandas(merge_partition, "node long, reached long, priority long")
        .groupBy("node")
        .agg(F.expr("min_by(reached, (priority, reached)) AS merged_into"))
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s ``degree``, ``strength`` (weighted degree) and PageRank ``score``.

    Scores are guaranteed to be within the relative ``tolerance``. ``edges`` must list every edge in both directions
    as ``source``, ``target`` and ``weight``. The transition matrix then has real eigenvalues, so adding momentum
    (second-order Richardson iteration) converges in about a quarter of the steps of power iteration.
    """
    nodes = materialize(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    node_count, total_strength = nodes.selectExpr(
        "greatest(count(*), 1)", "nvl(sum(strength), 1)"
    ).first()
    restart_prob = f"{(1 - damping) / node_count}D"
    momentum = f"{2 / (1 + (1 - damping**2) ** 0.5)}D"
    # Zero-weight self-loops carry each node's own state forward, so each iteration reads the state only once.
    self_loops = nodes.selectExpr("node", "node AS target", "0 AS weight")
    links = edges.selectExpr("source AS node", "target", "weight").unionByName(
        self_loops
    )

    def update_scores(state: DataFrame, use_broadcast: bool) -> DataFrame:
        return (
            links.join(F.broadcast(state) if use_broadcast else state, "node")
            .groupBy("target")
            .agg(
                F.expr(
                    f"{restart_prob} + {damping}D * sum(score * weight / strength) AS stepped"
                ),
                *(
                    F.expr(f"max(IF(weight = 0, {name}, NULL)) AS {name}")
                    for name in ("strength", "score", "previous")
                ),
            )
            .selectExpr(
                "target AS node",
                "strength",
                f"{momentum} * stepped + (1 - {momentum}) * previous AS score",
                "score AS previous",
                f"greatest(stepped, {restart_prob}) AS stepped",
                "abs(stepped - score) AS moved",
            )
        )

    initial_score = f"{restart_prob} + {damping}D * strength / {total_strength}"
    state = nodes.selectExpr(
        "node", "strength", f"{initial_score} AS score", f"{initial_score} AS previous"
    )
    # Residuals within a fraction of the restart term cause a relative error of at most that fraction. The excess is
    # bounded in the strength-scaled max norm, where a power step is a contraction. Each part gets half the tolerance.
    half_tolerance = tolerance / (2 + 2 * tolerance)
    excess_residual = (
        f"max(greatest(moved - {half_tolerance}D * {restart_prob}, 0) / strength)"
    )
    error_bound = f"nvl({excess_residual} * max(strength / stepped), 0) * {damping / (1 - damping)}D"
    while True:
        use_broadcast = fits_broadcast(state)
        for _ in range(_STEPS_PER_CHECK):
            state = update_scores(state, use_broadcast)
        state = materialize(state)
        if state.selectExpr(error_bound).first()[0] <= half_tolerance:
            return nodes.join(state.selectExpr("node", "stepped AS score"), "node")
