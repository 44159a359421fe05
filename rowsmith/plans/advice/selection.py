"""Selection of which recommended indexes to create.

Both jobs first deduplicate recommendations by column set. The cost for a heavily skewed table
therefore depends only on its number of distinct column sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.containment import (
    find_containment_pairs,
    is_subset,
    find_maximal_set_candidates,
)
from rowsmith.operators.joins import join_aggregate
from rowsmith.plans.advice.listing import (
    INCLUDE_USAGE,
    KEY_USAGES,
    filter_entries_by_usage,
)
from rowsmith.sources.scratch import snapshot_with_count, snapshot

TABLE_KEY = ["database_id", "table_name"]


def _column_set(entries: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(entries["column_id"])))


def find_widest_covering_index(advice: DataFrame) -> DataFrame:
    """Map each recommendation with key columns to the widest one covering it, possibly itself.

    A covering index has the same keys and a superset of the included columns; the widest has the
    most included columns. Ties go to the lowest handle. A recommendation covered by a strictly
    wider one is never selected.
    """
    keys = {
        usage.lower(): _column_set(filter_entries_by_usage(usage))
        for usage in KEY_USAGES
    }
    group_keys = [*TABLE_KEY, *keys]
    indexes = (
        advice.withColumns(
            {**keys, "members": _column_set(filter_entries_by_usage(INCLUDE_USAGE))}
        )
        .where(F.isnotnull("table_name") & (F.size(F.concat(*keys)) > 0))
        .select("index_handle", *group_keys, "members")
    )
    column_sets = snapshot(
        indexes.groupBy(*group_keys, "members").agg(
            F.min("index_handle").alias("handle")
        )
    )
    widest_handle = F.min_by(
        "outer.handle", F.struct(-F.size("outer.members"), "outer.handle")
    )
    covering_indexes = (
        find_containment_pairs(
            column_sets,
            snapshot(find_maximal_set_candidates(column_sets, group_keys)),
            group_keys,
        )
        .groupBy(*group_keys, "inner.members")
        .agg(widest_handle.alias("keep_handle"))
    )
    return join_aggregate(indexes, covering_indexes, [*group_keys, "members"]).select(
        "index_handle",
        "keep_handle",
        (F.col("keep_handle") != F.col("index_handle")).alias("is_redundant"),
    )


def select_indexes_greedily(
    advice: DataFrame, groups: DataFrame, max_per_table: int
) -> DataFrame:
    """Select up to `max_per_table` indexes per table, each covering the most remaining seeks.

    An index covers every recommendation whose columns it contains. Each iteration selects the next
    index for all tables at once, so there are at most `max_per_table` iterations regardless of the
    number of tables.
    """
    if max_per_table < 1:
        raise ValueError("per_table must be at least 1")
    seeks = groups.where("user_seeks > 0").groupBy("index_handle").sum("user_seeks")
    column_sets = snapshot(
        advice.withColumn("members", _column_set(F.col("advised_columns")))
        .where(F.isnotnull("table_name") & (F.size("members") > 0))
        .join(seeks.toDF("index_handle", "seeks"), "index_handle", "left")
        .groupBy(*TABLE_KEY, "members")
        .agg(F.min("index_handle").alias("handle"), F.sum("seeks").alias("seeks"))
    )
    pairs = find_containment_pairs(
        column_sets.where("seeks > 0"), column_sets, TABLE_KEY
    )
    coverage = snapshot(
        pairs.select("outer.handle", F.col("inner.handle").alias("served"))
    )
    selected, count = snapshot_with_count(
        _select_best_indexes(column_sets, coverage, pick_no=1)
    )
    for pick_no in range(2, max_per_table + 1):
        if count == 0:
            break
        new_indexes, count = snapshot_with_count(
            _select_best_indexes(
                _filter_uncovered(column_sets, selected), coverage, pick_no
            )
        )
        selected = selected.union(new_indexes)
    return selected.drop("members")


def _select_best_indexes(
    uncovered: DataFrame, coverage: DataFrame, pick_no: int
) -> DataFrame:
    remaining_seeks = uncovered.select(F.col("handle").alias("served"), "seeks")
    gains = (
        coverage.join(remaining_seeks, "served")
        .groupBy("handle")
        .agg(F.sum("seeks").alias("gain"))
    )
    best_index = F.min(F.struct(-F.col("gain"), "handle", "gain", "members"))
    return (
        uncovered.join(gains, "handle")
        .groupBy(*TABLE_KEY)
        .agg(
            F.lit(pick_no).alias("pick_no"),
            best_index["handle"].alias("index_handle"),
            best_index["gain"].alias("gained_seeks"),
            best_index["members"].alias("members"),
        )
    )


def _filter_uncovered(column_sets: DataFrame, selected: DataFrame) -> DataFrame:
    selected_sets = selected.select(F.struct(*TABLE_KEY, "members").alias("pick"))
    same_table = [F.col(name) == F.col(f"pick.{name}") for name in TABLE_KEY]
    is_covered = is_subset(F.col("members"), F.col("pick.members"))
    return column_sets.join(selected_sets, [*same_table, is_covered], "anti")
