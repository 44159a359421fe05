"""Traverse causal chains of events to any depth and across sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ancestry import AncestorIndex
from rowsmith.plans.workload.events import deduplicate_events


def _build_ancestry(trace: DataFrame, weight: Column) -> AncestorIndex:
    events = deduplicate_events(trace, "parent_event_id", weight)
    return AncestorIndex.of(events.toDF("node", "parent", "weight"))


def find_chain_roots(trace: DataFrame) -> DataFrame:
    """Return each event's root (the first known event in its chain) and depth.

    `chain_state` is 'complete' if the root has no parent, 'broken' if its parent is missing from
    the trace, and 'loop', with null root and depth, if the chain reaches a cycle.
    """
    ancestry = _build_ancestry(trace, F.lit(0))
    rooted = ancestry.roots().select(
        F.col("node").alias("event_id"),
        F.col("root").alias("root_event_id"),
        F.col("depth").cast("int"),
        F.when(F.col("is_origin"), "complete").otherwise("broken").alias("chain_state"),
    )
    return rooted.union(
        ancestry.endless().select("node", F.lit(None), F.lit(None), F.lit("loop"))
    )


def compute_inclusive_cost(trace: DataFrame) -> DataFrame:
    """Compute each event's descendant count and inclusive duration, excluding cyclic chains."""
    totals = _build_ancestry(trace, F.col("duration_us")).subtree_totals()
    return totals.toDF("event_id", "descendants", "inclusive_us")
