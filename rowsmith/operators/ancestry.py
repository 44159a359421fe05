"""Hierarchy traversal at any depth using base-4 pointer jumping.

Level k holds every node that has an ancestor 4**k edges up (one stride), along with its ancestors
at one to four strides. The fourth is the first ancestor of the next level, so a chain of depth d
needs about log4(d) levels, which shrink as shallow nodes drop out. Each level is a snapshot, which
truncates lineage and survives executor loss. An ancestor with many descendants skews the joins
against these snapshots; adaptive query execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.sources.scratch import snapshot_with_count, snapshot

STRIDES = 4


@dataclass(frozen=True)
class AncestorIndex:
    """A multi-level pointer-jumping index over a set of nodes.

    A `stop` is a struct of an `ancestor` and an `is_origin` flag, true if that ancestor's parent is
    null. `links` holds every `node` with its `parent`, its `weight` and the `stop` for its parent,
    which is null if the parent does not exist. Each level has `node`, `weight` and a `stops` array.
    """

    links: DataFrame
    levels: list[DataFrame]

    @classmethod
    def of(cls, nodes: DataFrame) -> AncestorIndex:
        """Build the index from rows of (`node`, `parent`, `weight`), one per node."""
        nodes_snapshot = snapshot(nodes)
        self_stop = F.struct(
            F.col("node").alias("ancestor"), F.isnull("parent").alias("is_origin")
        )
        stops = nodes_snapshot.select("node", self_stop.alias("stop"))
        links = snapshot(_join_jumps(nodes_snapshot, F.col("parent"), stops, "stop"))
        jumps = links.where("stop IS NOT NULL")
        levels = []
        while True:
            level, boundary_count = snapshot_with_count(
                _build_level(jumps), F.size("stops") == STRIDES - 1
            )
            levels.append(level)
            # Any acyclic chain that extends past this level has a node with STRIDES - 1 stops.
            if boundary_count == 0:
                return cls(links, levels)
            jumps = level.where(_has_max_stops()).withColumn("stop", _last_stop())

    def endless(self) -> DataFrame:
        """Return every `node` that is part of a cycle or whose parent chain leads into one."""
        return self.levels[-1].where(_has_max_stops()).select("node")

    def roots(self) -> DataFrame:
        """Return `root`, `depth` and the root's `is_origin` for each `node` with acyclic ancestry.

        Traversal starts at the highest level that contains the node. At that level and each lower
        one, it jumps to the farthest ancestor reachable from its current position.
        """
        paths = None
        for exponent, level in reversed(list(enumerate(self.levels))):
            distance = F.size("stops").cast("bigint") * STRIDES**exponent
            jumps = level.where(~_has_max_stops()).select(
                "node", _last_stop().alias("stop"), distance.alias("depth")
            )
            paths = (
                jumps if paths is None else _advance_walkers(paths, jumps).union(jumps)
            )
        root_nodes = self.links.where("stop IS NULL").select(
            "node",
            F.col("node").alias("root"),
            F.lit(0).alias("depth"),
            F.isnull("parent"),
        )
        resolved = paths.select("node", "stop.ancestor", "depth", "stop.is_origin")
        return resolved.withColumnRenamed("ancestor", "root").union(root_nodes)

    def subtree_totals(self) -> DataFrame:
        """Return the `descendants` count and `total` subtree weight for each `node`.

        The total includes the node's own weight. Nodes with cyclic ancestry are excluded.

        At each level, every node propagates its own and its accumulated weight up by one, two and
        three strides. Each distance has a unique base-4 representation, so a weight reaches each
        ancestor exactly once. Partial aggregation before the shuffle keeps an ancestor with many
        descendants from becoming a hot key.
        """
        # Weights accumulate repeatedly in cycles, so the sums use a wider type than the result.
        accumulated = self.links.limit(0).select(
            "node",
            F.lit(0).cast("bigint").alias("descendants"),
            F.lit(0).cast("decimal(38,0)").alias("below"),
        )
        descendants = F.zeroifnull("descendants")
        descendant_weight = F.zeroifnull("below")
        total = descendant_weight + F.zeroifnull("weight")
        self_recipient = F.when(descendants > 0, F.col("node"))
        recipients = F.array(
            self_recipient, *(F.get("stops.ancestor", i) for i in range(STRIDES - 1))
        )
        is_self = F.col("strides") == 0
        for level in reversed(self.levels):
            accumulated = (
                level.join(accumulated, "node", "full")
                .select("*", F.posexplode(recipients).alias("strides", "recipient"))
                .where(F.isnotnull("recipient"))
                .groupBy(F.col("recipient").alias("node"))
                .agg(
                    F.sum(descendants + (~is_self).cast("int")).alias("descendants"),
                    F.sum(F.when(is_self, descendant_weight).otherwise(total)).alias(
                        "below"
                    ),
                )
            )
        return (
            self.links.join(self.endless(), "node", "anti")
            .join(accumulated, "node", "left")
            .select(
                "node",
                descendants.alias("descendants"),
                total.cast("bigint").alias("total"),
            )
        )


def _has_max_stops() -> Column:
    return F.size("stops") == STRIDES


def _last_stop() -> Column:
    return F.element_at("stops", -1)


def _join_jumps(
    df: DataFrame, lookup_key: Column, jumps: DataFrame, output_col: str
) -> DataFrame:
    """Look up the node `lookup_key` in `jumps` and add its `stop` as `output_col`.

    Rows with a null lookup key join on their own node instead, to avoid null-key skew.
    """
    lookup = jumps.select(F.col("node").alias("_via"), F.col("stop").alias(output_col))
    joined = df.withColumn("_via", F.coalesce(lookup_key, "node")).join(
        lookup, "_via", "left"
    )
    return joined.select(
        *df.columns, F.when(lookup_key.isNotNull(), F.col(output_col)).alias(output_col)
    )


def _build_level(jumps: DataFrame) -> DataFrame:
    stop_cols = [f"stop{stride}" for stride in range(1, STRIDES + 1)]
    level = jumps.select("node", "weight", F.col("stop").alias(stop_cols[0]))
    for prev_col, next_col in zip(stop_cols, stop_cols[1:]):
        level = _join_jumps(level, F.col(f"{prev_col}.ancestor"), jumps, next_col)
    return level.select(
        "node", "weight", F.array_compact(F.array(*stop_cols)).alias("stops")
    )


def _advance_walkers(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    next_jumps = jumps.toDF("_via", "next_stop", "further")
    return (
        paths.withColumn("_via", F.col("stop.ancestor"))
        .join(next_jumps, "_via", "left")
        .select(
            "node",
            F.coalesce("next_stop", "stop").alias("stop"),
            (F.col("depth") + F.zeroifnull("further")).alias("depth"),
        )
    )
