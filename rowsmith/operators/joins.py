"""Joins that tolerate skewed keys.

None of them forces a broadcast. Spark broadcasts a side only if it is small enough, and shuffles
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.slicing import SLICE_COLUMN, sample_range_bounds

PAIRS_PER_TASK = 4_000_000


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the join keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. The join would reuse the aggregate's partitioning, so a rebalance adds that shuffle.
    Joins to stored tables and snapshots do not need this.
    """
    return df.join(agg_df.hint("rebalance"), list(join_keys), how)


def distinct_after_join(joined: DataFrame) -> DataFrame:
    """Deduplicate the result of a join on a possibly skewed key.

    A plain `distinct` would reuse the join's partitioning, preventing Spark from splitting skewed
    partitions.
    """
    return joined.hint("rebalance").distinct()


def prefilter_join_keys(large_df: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    """Filter the unique keys of `large_df` to those in `df`, ready to be joined back to `df`.

    An outer or anti join cannot broadcast `df`, so it would shuffle the large table even when `df`
    has only a few rows. This semi join can use a broadcast.
    """
    referenced_keys = df.select(join_key).dropna().distinct()
    return (
        large_df.select(join_key)
        .join(referenced_keys, join_key, "semi")
        .hint("rebalance")
    )


def join_range_partitioned(
    left: DataFrame, right: DataFrame, join_key: str, left_count: int
) -> DataFrame:
    """Left-join on a unique key, leaving the result range-partitioned by that key."""
    bounds = sample_range_bounds(left, [join_key], left_count)
    joined = bounds.spread(left).join(
        bounds.spread(right).hint("merge"), [join_key, SLICE_COLUMN], "left"
    )
    return joined.drop(SLICE_COLUMN)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Perform a salted inner equi-join on keys that may repeat on both sides.

    AQE measures skew by input size, so it misses keys with modest input and huge output. These
    keys are salted on both sides, and each pair of salt buckets is joined separately. Salts depend
    on row position, so both sides must be read from files. The result is a single lazy query that
    materialises nothing.
    """
    skewed_keys = _find_skewed_keys(left, right, join_keys, pairs_per_task)
    salt_cols = ["_left_band", "_right_band"]
    salted_keys = [*join_keys, *salt_cols]
    num_partitions = get_shuffle_partitions(left)
    salted_left = _salt_and_replicate(
        left, skewed_keys, join_keys, *salt_cols
    ).repartition(num_partitions, *salted_keys)
    salted_right = _salt_and_replicate(
        right, skewed_keys, join_keys, *reversed(salt_cols)
    ).repartition(num_partitions, *salted_keys)
    return salted_left.join(salted_right, salted_keys).drop(*salt_cols)


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], pairs_per_task: int
) -> DataFrame:
    """Return keys whose join output exceeds `pairs_per_task`, with salt bucket counts per side."""
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    rows_per_bucket = sqrt(pairs_per_task)
    return (
        left.select(*join_keys, F.lit(True).alias("is_left"))
        .union(right.select(*join_keys, F.lit(False)))
        .dropna()
        .groupBy(*join_keys)
        .agg(
            (left_count.cast("double") * right_count).alias("_pairs"),
            F.ceil(left_count / rows_per_bucket).alias("_left_bands"),
            F.ceil(right_count / rows_per_bucket).alias("_right_bands"),
        )
        .where(F.col("_pairs") > pairs_per_task)
    )


def _salt_and_replicate(
    df: DataFrame,
    skewed_keys: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row a salt for this side and replicate it for every salt of the other side."""
    hashed = df.withColumn("_place", F.xxhash64(F.monotonically_increasing_id()))
    return (
        join_aggregate(hashed, skewed_keys, join_keys, "left")
        .fillna(1, [f"{salt_col}s", f"{other_salt_col}s"])
        .select(
            *df.columns,
            F.pmod("_place", f"{salt_col}s").alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)).alias(
                other_salt_col
            ),
        )
    )


def cross_join_axes(first: DataFrame, *axes: DataFrame) -> DataFrame:
    """Return the Cartesian product of the axes, for reports that must show empty cells."""
    return reduce(lambda acc, axis: acc.crossJoin(axis), axes, first)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to `repartition` stops Spark from coalescing small but costly partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
