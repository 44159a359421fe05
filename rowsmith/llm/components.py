"""Distributed connected components for graphs too large to fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.joins import distinct_after_join
from rowsmith.operators.slicing import choose_task_count
from rowsmith.sources.scratch import snapshot


def connected_components(edges: DataFrame, nodes: int) -> DataFrame:
    """Return each connected `node` and its `component`, given integer edges (`a`, `b`).

    A component is labelled with an arbitrary one of its nodes. Each iteration labels every node
    with the lowest-hash node among itself and its neighbours, then contracts nodes that share a
    label (Łącki et al. 2018). This removes a constant fraction of the nodes, even on a long chain.
    Every iteration is materialised, so losing an executor costs at most one iteration. `nodes` is
    an estimated node count, used only to choose the initial number of partitions.
    """
    edges = snapshot_by_row_count(_to_undirected_edges(edges).distinct(), nodes)
    label_maps = []
    while edge_count := edges.count():
        labels = snapshot_by_row_count(
            _min_rank_neighbours(edges, seed=len(label_maps)), edge_count
        )
        for endpoint in ("a", "b"):
            edges = edges.join(labels.toDF(endpoint, "name"), endpoint).withColumn(
                endpoint, F.col("name")
            )
            edges = edges.select("a", "b")
        edges = snapshot_by_row_count(
            distinct_after_join(_to_undirected_edges(edges)), edge_count
        )
        label_maps.append(labels)
    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for labels in reversed(label_maps):
        components = labels.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = components.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def snapshot_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Snapshot `df`, coalesced to the number of files needed for about `row_count` narrow rows."""
    return snapshot(df.coalesce(choose_task_count(df.sparkSession, row_count)))


def reduce_to_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a task-local 2 x N edge array to (root, node) edges with the same connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
    )


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("name"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("name", "rank").alias("component"))
