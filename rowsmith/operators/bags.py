"""Multiset operations that preserve duplicates and scale to heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.hashing import content_hash
from rowsmith.operators.joins import get_shuffle_partitions

SURPLUS = "surplus"
COPIES_PER_CHUNK = 100_000


def multisets_equal(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames are equal as multisets, without shuffling their rows.

    Compares row counts and sums of row hashes, so a difference goes undetected with a probability
    of about one in 2**56. Use `multiset_difference` to list the differing rows.
    """
    digest = F.shiftright(content_hash(*left.columns), 8).cast("decimal(18,0)")
    signed = left.select(F.lit(1), digest).union(right.select(F.lit(-1), -digest))
    return not any(
        signed.toDF("rows", "digest").agg(F.sum("rows"), F.sum("digest")).first()
    )


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `surplus` as the left count minus the right count."""
    signed = left.withColumn(SURPLUS, F.lit(1)).unionByName(
        right.withColumn(SURPLUS, F.lit(-1))
    )
    net_counts = signed.groupBy(*left.columns).agg(F.sum(SURPLUS).alias(SURPLUS))
    return net_counts.where(F.col(SURPLUS) != 0)


def subtract_rows(
    df: DataFrame, to_remove: DataFrame, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Subtract rows like `exceptAll`, but expand heavily duplicated rows across multiple tasks."""
    remaining = multiset_difference(df, to_remove).where(F.col(SURPLUS) > 0)
    return explode_range(remaining, F.lit(1), F.col(SURPLUS), SURPLUS, chunk).drop(
        SURPLUS
    )


def subtract_small_multiset(df: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Subtract rows like `subtract_rows`, but aggregate only those with a match in `to_remove`."""
    removal_keys = to_remove.select(F.struct(*df.columns).alias("_gone"))
    join_condition = F.struct(*df.columns) == F.col("_gone")
    matched = df.join(removal_keys, join_condition, "semi")
    return df.join(removal_keys, join_condition, "anti").union(
        subtract_rows(matched, to_remove)
    )


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row for every integer in [`start`, `end`], splitting long ranges across tasks."""
    with_bounds = df.withColumns(
        {"_first": start.cast("bigint"), "_last": end.cast("bigint")}
    )
    needs_split = F.col("_last") - F.col("_first") >= chunk
    chunks = (
        with_bounds.where(needs_split)
        .withColumn("_first", F.explode(F.sequence("_first", "_last", F.lit(chunk))))
        .withColumn("_last", F.least("_last", F.col("_first") + (chunk - 1)))
        .repartition(get_shuffle_partitions(df), *with_bounds.columns)
    )
    numbers = F.explode(F.sequence("_first", "_last"))
    return (
        with_bounds.where(~needs_split)
        .union(chunks)
        .withColumn(output_col, numbers)
        .drop("_first", "_last")
    )
