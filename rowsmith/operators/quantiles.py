"""Exact percentiles of groups of any size, and equal-depth histograms."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from math import ulp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.slicing import (
    SLICE_COLUMN,
    RangeBounds,
    array_literal,
    cap_summary_tasks,
)
from rowsmith.operators.windows import GroupSum, RunningSum, apply_distributed_window


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return each group's `count` of non-null values and one column per named percentile.

    Uses the nearest-rank method: the smallest value with at least the given percent of the group
    at or below it. Spark's built-in `percentile` would hold all of a group's distinct values in
    one task's memory.
    """
    frequency = F.col("count")
    value_counts = df.dropna(subset=[value_col]).groupBy(*group_cols, value_col).count()
    ranked = apply_distributed_window(
        value_counts,
        group_cols,
        [value_col],
        _reached=RunningSum(frequency),
        _size=GroupSum(frequency),
    )
    percentiles = [
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_size") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
    return ranked.groupBy(*group_cols).agg(
        F.sum(frequency).alias("count"), *percentiles
    )


def equal_depth_histogram(
    df: DataFrame, value_col: str, num_buckets: int, accuracy: int = 4_000
) -> DataFrame:
    """Split an integer column's non-null values into `num_buckets` ranges of similar row count.

    Each `upper_bound` occurs in the data, with a rank error of at most 1/`accuracy` of the rows,
    and the last is the maximum. `step_rows` is exact. Neither of the two passes shuffles values.
    """
    values = df.select(value_col).dropna()
    probabilities = [step / num_buckets for step in range(1, num_buckets + 1)]
    estimates, max_value = (
        cap_summary_tasks(values)
        .agg(F.percentile_approx(value_col, probabilities, accuracy), F.max(value_col))
        .first()
    )
    # The sketch uses doubles, so pad the estimates to cover rounding error on very large integers.
    padded = [
        min(estimate + int(ulp(estimate) / 2), max_value)
        for estimate in estimates or []
    ]
    bounds = [*padded[:-1], max_value] if padded else []
    slices = RangeBounds(F.col(value_col), bounds).label(values).groupBy(SLICE_COLUMN)
    slice_stats = slices.agg(
        F.max(value_col).alias("upper_bound"), F.count("*").alias("rows")
    )
    # Buckets with equal bounds share one slice, whose rows count only towards the first of them.
    slice_by_bucket = array_literal([bisect_left(bounds, bound) for bound in bounds])
    step = F.col("step")
    return (
        df.sparkSession.tvf.posexplode(slice_by_bucket)
        .toDF("step", SLICE_COLUMN)
        .join(slice_stats, SLICE_COLUMN)
        .select(
            (step + 1).alias("step_no"),
            "upper_bound",
            F.when(step == F.col(SLICE_COLUMN), F.col("rows"))
            .otherwise(0)
            .alias("step_rows"),
        )
    )
