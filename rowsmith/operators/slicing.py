"""Range partitioning of ordered data into slices of roughly equal size.

Ordered operations on a whole table, or on a heavily skewed key, cannot run in a single task.
The operators built on this module process each slice independently and then combine the results
using one or two summary rows per slice. A row's slice depends only on its values and on fixed
range bounds, so the assignment is deterministic across passes and task retries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

SLICE_COLUMN = "_slice"

MIN_TASKS = 4
MAX_TASKS = 50_000
MAX_SUMMARY_TASKS = 10_000
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 4_000_000
SAMPLES_PER_SLICE = 200
MAX_SAMPLES = 1_000_000

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses the cluster's parallelism and limits the rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / MIN_TASK_ROWS)
    )
    return min(MAX_TASKS, max(MIN_TASKS, parallelism, ceil(row_count / MAX_TASK_ROWS)))


def cap_summary_tasks(df: DataFrame) -> DataFrame:
    """Limit the partition count before a sketch or top-k aggregation.

    A single task merges the partial results, so the cap bounds its work regardless of table size.
    """
    return df.coalesce(MAX_SUMMARY_TASKS)


def array_literal(
    values: Sequence[int | str], element_type: DataType = LongType()
) -> Column:
    """Build an array literal from integers or JSON values, sent to the JVM as a single string."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, values))}]"), ArrayType(element_type)
    )


def collect_keys_as_json(keys: DataFrame) -> list[str]:
    """Collect a small DataFrame as JSON rows that round-trip losslessly through `array_literal`."""
    return [
        text
        for (text,) in keys.select(
            F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]


@dataclass(frozen=True, eq=False)
class RangeBounds:
    """Range bounds on `key`. Point i is the inclusive upper bound of slice i.

    The last slice has no upper bound. The points are integers in any order, or JSON-encoded
    structs in ascending order.
    """

    key: Column
    points: Sequence[int | str]
    element: DataType = LongType()

    @property
    def slices(self) -> int:
        return len(self.points) + 1

    def _ascending(self) -> Sequence[int | str]:
        return (
            self.points if isinstance(self.element, StructType) else sorted(self.points)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` using a binary search, unrolled to stay within Spark codegen.

        Each step embeds only the bounds it can reach, so each bound appears once in the plan. To
        select one slice use `holds`: Spark would push a filter on the column down through every
        step of the search, doubling the predicate's size each time.
        """
        points = self._ascending()
        slice_id = F.col(SLICE_COLUMN)
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        for power in reversed(range(len(points).bit_length())):
            stride = 1 << power
            midpoints = array_literal(points[stride - 1 :: 2 * stride], self.element)
            is_above = self.key > F.get(midpoints, slice_id)
            df = df.withColumn(
                SLICE_COLUMN, 2 * slice_id + F.when(is_above, 1).otherwise(0)
            )
        return df

    def spread(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` and repartition to one partition per slice."""
        return self.label(df).repartitionById(self.slices, F.col(SLICE_COLUMN))

    def holds(self, index: int) -> Column:
        """Return a predicate matching the rows in slice `index`.

        Struct comparisons are not pushed down to file scans, so the first column is also bounded.
        """
        points, predicate = self._ascending(), F.lit(True)
        first_column = (
            self.element.names[0] if isinstance(self.element, StructType) else None
        )
        if index > 0:
            low = array_literal([points[index - 1]], self.element)[0]
            predicate &= self.key > low
            if first_column:
                predicate &= low[first_column].isNull() | (
                    F.col(first_column) >= low[first_column]
                )
        if index < len(points):
            high = array_literal([points[index]], self.element)[0]
            predicate &= self.key <= high
            if first_column:
                predicate &= F.isnull(first_column) | (
                    F.col(first_column) <= high[first_column]
                )
        return predicate

    def sizes(self, df: DataFrame) -> list[int]:
        """Return the exact row count of each slice."""
        counts = dict(self.label(df).groupBy(SLICE_COLUMN).count().collect())
        return [counts.get(index, 0) for index in range(self.slices)]


def sample_range_bounds(
    df: DataFrame, order: Sequence[str], row_count: int, num_slices: int | None = None
) -> RangeBounds:
    """Sample bounds that split `df` into about `num_slices` slices by ascending `order`.

    Nulls sort first. The sample is capped at about `MAX_SAMPLES` keys and affects only how balanced
    the slices are. Rows with equal keys share a slice, so `order` should end with a unique column.
    """
    num_slices = num_slices or choose_task_count(df.sparkSession, row_count)
    sample_size = min(MAX_SAMPLES, num_slices * SAMPLES_PER_SLICE)
    keys = df.select(*order)
    sample = collect_keys_as_json(
        keys.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    )
    sample.sort(
        key=lambda key: [
            (value is not None, value) for value in json.loads(key).values()
        ]
    )
    positions = {
        len(sample) * index // num_slices for index in range(1, num_slices) if sample
    }
    # Python's ordering of JSON values is close enough to choose bounds, but the binary search
    # needs them in Spark's sort order.
    points = F.sort_array(
        array_literal([sample[position] for position in positions], keys.schema)
    )
    points_json = F.transform(
        points, lambda point: F.to_json(point, _LOSSLESS_JSON_OPTIONS)
    )
    [(sorted_points,)] = df.sparkSession.sql("VALUES (0)").select(points_json).collect()
    return RangeBounds(F.struct(*order), sorted_points, keys.schema)
