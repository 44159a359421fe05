"""Set containment joins within groups, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.joins import join_aggregate, join_many_to_many
from rowsmith.operators.slicing import choose_task_count
from rowsmith.sources.scratch import snapshot

MAX_NARROW_MEMBERS = 10

# Sentinel outside the 32-bit range, added to every set so that the empty set has a join key.
_COMMON_MEMBER = 2**32


def is_subset(inner: Column, outer: Column) -> Column:
    """Return whether every element of the array `inner` is in the array `outer`."""
    return F.size(F.array_except(inner, outer)) == 0


def find_containment_pairs(
    inner_sets: DataFrame,
    outer_sets: DataFrame,
    group_cols: Sequence[str],
    max_narrow: int = MAX_NARROW_MEMBERS,
) -> DataFrame:
    """Pair each inner set with every outer set in the same group that contains it.

    Both inputs are read several times and must have one row per group and `members`, a sorted
    array of distinct integers. The result has the group columns, plus each side's remaining
    columns as the structs `inner` and `outer`.

    Outer sets with at most `max_narrow` members are matched by enumerating their subsets and
    equi-joining on them. Larger sets have too many subsets, so they are matched through an
    inverted index on their members instead. Both strategies are exact.
    """

    def pack_struct(sets: DataFrame, struct_col: str) -> DataFrame:
        return sets.select(
            *group_cols,
            "members",
            F.struct(*sets.drop(*group_cols).columns).alias(struct_col),
        )

    is_wide = F.size("members") > max_narrow
    stats = outer_sets.agg(
        F.count_if(is_wide), F.sum(F.when(~is_wide, _subset_count()))
    )
    num_wide, num_subsets = stats.first()
    inner = pack_struct(inner_sets, "inner")
    outer = pack_struct(outer_sets, "outer")
    narrow_sets = outer.where(~is_wide).repartition(
        choose_task_count(outer_sets.sparkSession, num_subsets or 0)
    )
    pairs = _join_by_subset_enumeration(inner, narrow_sets, group_cols)
    return (
        pairs.union(_join_by_rarest_member(inner, outer.where(is_wide), group_cols))
        if num_wide
        else pairs
    )


def find_maximal_set_candidates(
    sets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the sets that have no superset in their group with exactly one more member.

    The result includes all maximal sets. It prunes most sets when they are densely nested and
    would otherwise produce many containment pairs.
    """
    leave_one_out = F.transform(
        "members", lambda member: F.array_remove("members", member)
    )
    subsets = sets.select(
        *group_cols, F.explode(leave_one_out).alias("members")
    ).distinct()
    return sets.join(subsets.hint("merge"), [*group_cols, "members"], "anti")


def _subset_count() -> Column:
    return F.expr("shiftleft(1, size(members))")


def _bloom_signature(members_col: str) -> Column:
    """Build a 64-bit signature whose bits are also set in any superset's, as a cheap prefilter."""
    return F.expr(
        f"aggregate({members_col}, 0L, (bits, member) -> bits | shiftleft(1L, member & 63))"
    )


def _join_by_subset_enumeration(
    inner: DataFrame, outer: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    masks = F.sequence(F.lit(0), _subset_count() - 1)
    subset_members = F.filter("members", lambda _, index: F.getbit("mask", index) == 1)
    subsets = outer.withColumn("mask", F.explode(masks)).withColumn(
        "members", subset_members
    )
    # Prevent a broadcast: the exploded subsets are far larger than the planner estimates.
    matches = subsets.join(inner.hint("merge"), [*group_cols, "members"])
    return matches.select(*group_cols, "inner", "outer")


def _join_by_rarest_member(
    inner: DataFrame, outer: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Probe an inverted index of the outer sets with each inner set's most selective member."""
    member = F.explode(F.concat("members", F.array(F.lit(_COMMON_MEMBER)))).alias(
        "member"
    )
    join_keys = [*group_cols, "member"]
    with_signature = outer.withColumn("has", _bloom_signature("members"))
    inverted_index = snapshot(
        with_signature.select(*group_cols, "outer", "has", member)
    )
    member_counts = inverted_index.groupBy(*join_keys).count()
    probes = (
        join_aggregate(
            inner.select(*group_cols, "inner", member), member_counts, join_keys, "left"
        )
        .groupBy(*group_cols, "inner")
        .agg(
            F.min_by("member", F.struct(F.zeroifnull("count"), "member")).alias(
                "member"
            )
        )
        .withColumn("needs", _bloom_signature("inner.members"))
    )
    is_contained = is_subset(F.col("inner.members"), F.col("outer.members"))
    return (
        join_many_to_many(snapshot(probes), inverted_index, join_keys)
        .where(F.expr("needs & has = needs") & is_contained)
        .select(*group_cols, "inner", "outer")
    )
