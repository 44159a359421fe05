"""Ordered window functions that scale to groups of any size.

A standard window sorts each group in one task. `apply_distributed_window` splits large groups into
slices, evaluates the window per slice, and adjusts the results with values carried over from the
group's other slices.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowsmith.operators.slicing import SLICE_COLUMN, sample_range_bounds
from rowsmith.sources.scratch import snapshot_with_count

_GROUP_COLUMN = "_group"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The group's cumulative sum of `value` through the current row, treating nulls as 0."""

    value: Column

    def summarise(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice of a group."""
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Combine the group's partial aggregates into the carry value for one slice."""
        return F.sum(summary).over(slice_window.rowsBetween(_FIRST, -1))

    def evaluate(self, carry_value: Column, row_window: WindowSpec) -> Column:
        """Compute a row's result from the carry value and the window within its slice."""
        local_sum = F.sum(self.value).over(row_window.rowsBetween(_FIRST, 0))
        return F.zeroifnull(carry_value) + F.zeroifnull(local_sum)


class GroupSum(RunningSum):
    """The sum of `value` over the whole group, treating nulls as 0."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(_FIRST, _LAST))

    def evaluate(self, carry_value: Column, row_window: WindowSpec) -> Column:
        local_sum = F.sum(self.value).over(row_window.rowsBetween(_FIRST, _LAST))
        return F.zeroifnull(F.coalesce(carry_value, local_sum))


@dataclass(frozen=True, eq=False)
class Lag:
    """The previous row's `value`, or null for the first row of a group."""

    value: Column

    def summarise(self, order: Sequence[str]) -> Column:
        return F.max_by(self.value, F.struct(*order))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lag(summary).over(slice_window)

    def evaluate(self, carry_value: Column, row_window: WindowSpec) -> Column:
        is_slice_start = F.row_number().over(row_window) == 1
        return F.when(is_slice_start, carry_value).otherwise(
            F.lag(self.value).over(row_window)
        )


def apply_distributed_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningSum | Lag,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` in ascending `order`, nulls first.

    `order` must be unique within a group. Null keys are grouped like any other value.
    """
    materialised, row_count = snapshot_with_count(df)
    materialised = materialised.withColumn(_GROUP_COLUMN, F.xxhash64(*keys))
    bounds = sample_range_bounds(materialised, [_GROUP_COLUMN, *order], row_count)

    # Only groups that contain a range bound can span slices. That limits the carry values to two
    # rows per slice regardless of table size, so they are safe to broadcast.
    hashes = ", ".join(
        {str(json.loads(point)[_GROUP_COLUMN]) for point in bounds.points}
    )
    boundary_groups = materialised.where(f"{_GROUP_COLUMN} IN ({hashes or 'NULL'})")
    summaries = (
        bounds.label(boundary_groups)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                measure.summarise(order).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_values = summaries.select(
        F.struct(*keys).alias("_keys"),
        SLICE_COLUMN,
        *(
            measure.carry(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ),
    )

    row_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    result_columns = [
        measure.evaluate(F.col(name), row_window).alias(name)
        for name, measure in measures.items()
    ]
    return (
        bounds.spread(materialised)
        .withColumn("_keys", F.struct(*keys))
        .join(F.broadcast(carry_values), ["_keys", SLICE_COLUMN], "left")
        .select(*df.columns, *result_columns)
    )
