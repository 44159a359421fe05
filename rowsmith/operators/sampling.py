"""Reproducible stratified sampling and sampling from empirical distributions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.hashing import DeterministicRandom
from rowsmith.operators.bags import explode_range
from rowsmith.operators.numbering import ROW_NUMBER_COLUMN, numbers
from rowsmith.operators.windows import GroupSum, RunningSum, apply_distributed_window
from rowsmith.sources.scratch import snapshot


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounding the row count up.

    Rows in a stratum are equally likely to be selected. The sample depends only on `seed` and the
    unique integer `key`, not on row order or partitioning.
    """
    with_random = df.withColumn(
        "_lot", DeterministicRandom(seed, F.col(key)).bits("lot")
    )
    ranked = apply_distributed_window(
        with_random,
        strata,
        ["_lot", key],
        _place=RunningSum(F.lit(1)),
        _size=GroupSum(F.lit(1)),
    )
    is_sampled = (F.col("_place") - 1) * fraction.denominator < F.col(
        "_size"
    ) * fraction.numerator
    return ranked.where(is_sampled).select(*df.columns)


def sample_from_marginals(
    observed: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows, each with a `number`, from the column distributions of `observed`.

    Columns must hold integers or nulls and are drawn independently by inverse transform sampling.
    Each value covers a range of cumulative counts as long as its frequency. A random position
    (`ticket`) is matched to its range by an equi-join on fixed-width blocks. Blocks are drawn
    uniformly however skewed the values are, and columns may have any cardinality.
    """
    cumulative_counts = _cumulative_value_counts(observed)
    column_stats = (
        cumulative_counts.groupBy("name").agg(F.sum("count"), F.count("*")).collect()
    )
    sampled = numbers(observed.sparkSession, sample_size)
    if not column_stats:
        if sample_size:
            raise ValueError("cannot learn distributions from no rows")
        return sampled.withColumns(
            {name: F.lit(None).cast("bigint") for name in observed.columns}
        )

    rng = DeterministicRandom(seed, F.col(ROW_NUMBER_COLUMN))
    for name, row_count, distinct_count in column_stats:
        block_size = row_count // distinct_count
        first_block = F.expr(f"(end - count) div {block_size}")
        last_block = F.expr(f"(end - 1) div {block_size}")
        value_blocks = explode_range(
            cumulative_counts.where(F.col("name") == name),
            first_block,
            last_block,
            "block",
        )
        sampled = (
            sampled.withColumn("ticket", rng.integer(name, 0, row_count - 1))
            .withColumn("block", F.expr(f"ticket div {block_size}"))
            .join(value_blocks, "block")
            .where("ticket >= end - count AND ticket < end")
            .select(*sampled.columns, F.col("value").alias(name))
        )
    return sampled.select(ROW_NUMBER_COLUMN, *observed.columns)


def _cumulative_value_counts(observed: DataFrame) -> DataFrame:
    """Return the `count` and cumulative count (`end`) for each column `name` and `value`."""
    value_counts = [
        observed.groupBy(F.col(name).cast("bigint").alias("value"))
        .count()
        .withColumn("name", F.lit(name))
        for name in observed.columns
    ]
    all_counts = reduce(DataFrame.union, value_counts)
    return snapshot(
        apply_distributed_window(
            all_counts, ["name"], ["value"], end=RunningSum(F.col("count"))
        )
    )
