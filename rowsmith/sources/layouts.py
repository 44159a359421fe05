"""Physical table layouts that enable data skipping on reads and updates.

A layout maps each row to an integer position. A table consists of parts, each a Parquet file or
directory whose min and max positions are recorded at write time. Parts whose range contains none
of the requested positions are pruned.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate
from operator import index
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowsmith.functions.times import EPOCH, month_start
from rowsmith.operators.slicing import SLICE_COLUMN, RangeBounds
from rowsmith.sources.folders import read_parquet

NULL_POSITION = -(2**63)
MAX_FOLDER_PART_ROWS = 4_000_000

# Use small row groups and pages so that a lookup can skip most of each file it opens.
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 2_000,
}

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """A file or directory with its min and max positions and, if known, its row count.

    For an external file that the store did not write, `adopted_from` is the source table's path.
    """

    low: int
    high: int
    path: str
    rows: int | None = None
    adopted_from: str | None = None


@dataclass(frozen=True)
class Layout(ABC):
    """Base class for layouts organized by `key`. By default, the key value is the position."""

    key: str | None = None

    @abstractmethod
    def arrange(self, df: DataFrame, tasks: int | None) -> DataFrame:
        """Partition `df` for writing, into `tasks` partitions if given."""

    @abstractmethod
    def write(
        self, df: DataFrame, folder: str, retained_parts: Sequence[Part]
    ) -> list[Part]:
        """Write `df` to a new directory and return the parts to add to `retained_parts`."""

    def position(self) -> Column:
        """Return an expression for each row's position."""
        key = F.col(self.key) if self.key else F.lit(None)
        return F.coalesce(key.cast("bigint"), F.lit(NULL_POSITION))

    def position_of(self, value: int | date) -> int:
        """Convert a key value to its position."""
        return index(value)

    def between(self, low: int | date, high: int | date) -> Column:
        """Return an inclusive key range filter that supports predicate pushdown."""
        return F.col(self.key).between(low, high)

    def describe(self, scan_df: DataFrame) -> list[Part]:
        """Scan the key column and return one part per non-empty input file."""
        stats_df = scan_df.groupBy("_metadata.file_path").agg(
            F.min(self.position()), F.max(self.position()), F.count("*")
        )
        return [
            Part(low, high, unquote(path), row_count)
            for path, low, high, row_count in stats_df.collect()
        ]

    def hits(self, parts: Sequence[Part], wanted: DataFrame) -> list[int]:
        """Count the rows of `wanted` that fall within each part's position range."""
        if not parts:
            return []
        bounds = {part.high for part in parts} | {part.low - 1 for part in parts}
        bounds = sorted(bound for bound in bounds if bound >= NULL_POSITION)
        prefix_sums = list(
            accumulate(RangeBounds(self.position(), bounds).sizes(wanted), initial=0)
        )
        return [
            prefix_sums[bisect_left(bounds, part.high) + 1]
            - prefix_sums[bisect_left(bounds, part.low)]
            for part in parts
        ]


@dataclass(frozen=True)
class Unsorted(Layout):
    """Stores rows without sorting. A `key` that increases over time still allows pruning.

    A small write produces a single part. A large write with a `key` produces one part per file.
    """

    def arrange(self, df: DataFrame, tasks: int | None) -> DataFrame:
        return df.coalesce(tasks) if tasks else df

    def write(
        self, df: DataFrame, folder: str, retained_parts: Sequence[Part]
    ) -> list[Part]:
        observation = Observation()
        low = F.min(self.position()).alias("low")
        high = F.max(self.position()).alias("high")
        df.observe(observation, low, high, F.count("*").alias("rows")).write.parquet(
            folder
        )
        part = Part(path=folder, **observation.get)
        if self.key and part.rows > MAX_FOLDER_PART_ROWS:
            return self.describe(read_parquet(df.sparkSession, df.schema, folder))
        return [part] if part.rows else []


@dataclass(frozen=True)
class Clustered(Layout):
    """Sorts rows by an integer key (a date if `dated`) into files with non-overlapping ranges.

    If the key is not `unique`, hot keys are salted across as many adjacent files as needed.
    If `overlapping` is set, each write is sorted independently, so ranges may overlap.
    """

    unique: bool = True
    dated: bool = False
    overlapping: bool = False
    max_file_rows: int | None = None

    def position(self) -> Column:
        return Daily(self.key).position() if self.dated else super().position()

    def position_of(self, value: int | date) -> int:
        return (
            Daily(self.key).position_of(value)
            if self.dated
            else super().position_of(value)
        )

    def arrange(self, df: DataFrame, tasks: int | None) -> DataFrame:
        range_cols = [F.col(self.key)]
        if not self.unique:
            df = df.withColumn(
                "_spread", F.xxhash64(*df.columns, F.spark_partition_id())
            )
            range_cols.append(F.col("_spread"))
        num_partitions_arg = [tasks] if tasks else []
        return df.repartitionByRange(*num_partitions_arg, *range_cols).drop("_spread")

    def write(
        self, df: DataFrame, folder: str, retained_parts: Sequence[Part]
    ) -> list[Part]:
        if retained_parts and not self.overlapping:
            # Split the output at each retained part so that no new file spans a retained range.
            bounds = RangeBounds(
                self.position(),
                [max(part.high - 1, NULL_POSITION) for part in retained_parts],
            )
            sliced_df = bounds.label(df).sortWithinPartitions(SLICE_COLUMN, self.key)
            writer = sliced_df.write.partitionBy(SLICE_COLUMN)
        else:
            writer = df.sortWithinPartitions(self.key).write
        writer.options(
            maxRecordsPerFile=self.max_file_rows or 0, **_FINE_GRAINED_PARQUET_OPTIONS
        ).parquet(folder)
        return self.describe(read_parquet(df.sparkSession, df.schema, folder))


@dataclass(frozen=True)
class Daily(Layout):
    """Partitions by day on a date or timestamp column, with a separate partition for nulls.

    If rows are intervals that start at the `since` column, each part's range covers its intervals
    in full.
    """

    since: str | None = None

    period_name = "day"

    def arrange(self, df: DataFrame, tasks: int | None) -> DataFrame:
        # Rebalancing coalesces a small period into one file and splits a skewed one across tasks.
        return df.withColumn(self.period_name, self.period()).hint(
            "rebalance", self.period_name
        )

    def write(
        self, df: DataFrame, folder: str, retained_parts: Sequence[Part]
    ) -> list[Part]:
        observation = Observation()
        start = replace(self, key=self.since or self.key).position()
        # The size of this set is bounded by the number of periods, regardless of the row count.
        spans = F.collect_set(F.array(start, self.position())).alias("spans")
        df.observe(observation, spans).write.partitionBy(self.period_name).parquet(
            folder
        )
        min_start_by_end = {
            end: start for start, end in sorted(observation.get["spans"], reverse=True)
        }
        return [
            Part(low, high, f"{folder}/{self._folder(high)}")
            for high, low in min_start_by_end.items()
        ]

    def period(self) -> Column:
        """Return the start date of each row's period."""
        return F.col(self.key).cast("date")

    def position(self) -> Column:
        return F.coalesce(
            F.unix_date(self.period()).cast("bigint"), F.lit(NULL_POSITION)
        )

    def position_of(self, value: date) -> int:
        return date.toordinal(value) - EPOCH.toordinal()

    def between(self, low: date, high: date) -> Column:
        return F.col(self.key).cast("date").between(low, high)

    def _folder(self, position: int) -> str:
        if position == NULL_POSITION:
            return f"{self.period_name}={_NULL_PARTITION}"
        return f"{self.period_name}={date.fromordinal(EPOCH.toordinal() + position)}"


@dataclass(frozen=True)
class Monthly(Daily):
    """Partitions by month on a date or timestamp column, with a separate partition for nulls."""

    period_name = "month"

    def period(self) -> Column:
        return month_start(F.col(self.key))

    def position_of(self, value: date) -> int:
        return super().position_of(value.replace(day=1))
