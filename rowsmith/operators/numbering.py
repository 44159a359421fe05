"""Consecutive 64-bit row numbers, without moving the data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowsmith.functions.bitmaps import bitmap_word_base, bitmap_word_mask
from rowsmith.operators.slicing import (
    MAX_TASKS,
    SLICE_COLUMN,
    array_literal,
    sample_range_bounds,
    choose_task_count,
)
from rowsmith.sources.scratch import snapshot

ROW_NUMBER_COLUMN = "number"

# `monotonically_increasing_id` holds the position within a partition in its low 33 bits.
_POSITION_BITS = 33


def numbers(spark: SparkSession, count: int) -> DataFrame:
    """Return the integers from 1 to `count` in a column named `number`."""
    return spark.range(
        1, count + 1, numPartitions=choose_task_count(spark, count)
    ).toDF(ROW_NUMBER_COLUMN)


def _global_row_number(
    partition_id: Column, partition_sizes: Sequence[int], monotonic_id: Column
) -> Column:
    """Compute a row's number from its partition's offset and its `monotonically_increasing_id`."""
    offset = F.get(
        array_literal(list(accumulate(partition_sizes, initial=0))),
        partition_id.cast("int"),
    )
    return offset + monotonic_id.bitwiseAND((1 << _POSITION_BITS) - 1) + 1


def add_ordered_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str = ROW_NUMBER_COLUMN,
    count: int | None = None,
) -> DataFrame:
    """Number rows from 1 by ascending `order_cols`, nulls first. The last column should be unique.

    The rows are shuffled once. Their keys are read twice before that, so `df` must return the
    same rows each time it is evaluated, as stored tables and snapshots do. Pass a known or
    estimated `count` to skip counting the rows.
    """
    bounds = sample_range_bounds(df, order_cols, df.count() if count is None else count)
    row_number = _global_row_number(
        F.col(SLICE_COLUMN), bounds.sizes(df), F.monotonically_increasing_id()
    )
    return (
        bounds.spread(df)
        .sortWithinPartitions(*order_cols)
        .withColumn(output_col, row_number)
        .drop(SLICE_COLUMN)
    )


def is_dense_sequence(df: DataFrame, column: str) -> bool:
    """Check whether a column holds every integer from 1 to the row count, with a small shuffle."""
    if not isinstance(df.schema[column].dataType, IntegralType):
        return False
    bitmap_stats = df.groupBy(bitmap_word_base(column).alias("base")).agg(
        F.count("*"),
        F.bit_count(bitmap_word_mask(column)),
        F.min(column),
        F.max(column),
    )
    result = bitmap_stats.toDF("base", "rows", "different", "least", "most").selectExpr(
        "min(least) = 1 AND max(most) = sum(rows) AND sum(different) = sum(rows)"
    )
    return bool(result.first()[0])


def add_unordered_row_numbers(
    df: DataFrame, output_col: str = ROW_NUMBER_COLUMN
) -> DataFrame:
    """Number rows from 1 without a shuffle. Duplicate rows get distinct numbers.

    Row IDs are materialised first, so that counting and numbering both see the same assignment of
    rows to partitions.
    """
    with_ids = snapshot(
        df.coalesce(MAX_TASKS).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS)
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    partition_sizes = [counts.get(index, 0) for index in range(max(counts, default=0))]
    return with_ids.withColumn(
        output_col, _global_row_number(partition_id, partition_sizes, F.col(output_col))
    )
