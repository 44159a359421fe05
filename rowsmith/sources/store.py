"""A versioned store of related Parquet tables with atomic multi-table commits.

Plain appends are not enough for jobs that merge, refresh or resume: an interruption must leave
either the old tables or the new ones, never a mix. Spark therefore only writes new files, and a
transaction commits by publishing a small, numbered manifest of the current files. A store supports
one writer at a time; a conflicting writer fails instead of overwriting the other's commit.
"""

from __future__ import annotations

import logging
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import lru_cache, partial, reduce
from itertools import pairwise
from math import ceil
from time import monotonic, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.operators.joins import join_range_partitioned, prefilter_join_keys
from rowsmith.operators.slicing import choose_task_count
from rowsmith.sources import folders
from rowsmith.sources.definitions import quote_identifier
from rowsmith.sources.layouts import Layout, Part, Unsorted
from rowsmith.sources.scratch import scratch_folder

RETENTION = timedelta(hours=6)
SMALL_PART_ROWS = 1_000_000
MAX_SMALL_PARTS = 30

logger = logging.getLogger(__name__)

Edit = Callable[[DataFrame], DataFrame]


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer commits first. None of this transaction's writes are visible."""


@dataclass(frozen=True)
class StoredTable:
    """The name, schema and layout of one table in a store."""

    name: str
    schema: str
    layout: Layout = Unsorted()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast them to the schema types."""
        column_types = {
            quote_identifier(field.name): field.dataType
            for field in StructType.fromDDL(self.schema)
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in column_types.items()
            )
        )


class Version:
    """A point-in-time view of a store's tables. A table that was never written reads as empty."""

    def __init__(
        self, spark: SparkSession, number: int, tables: dict[str, list[Part]]
    ) -> None:
        self.spark = spark
        self.number = number
        self.tables = tables
        # Parts are immutable, so cache scans to avoid repeated file listing.
        self._scan = lru_cache(partial(folders.read_parquet, spark))

    def has(self, table: StoredTable) -> bool:
        return table.name in self.tables

    def parts(self, table: StoredTable) -> list[Part]:
        return self.tables.get(table.name, [])

    def parts_near(self, table: StoredTable, wanted: DataFrame) -> list[Part]:
        """Return the parts that may contain a layout key from `wanted`."""
        parts = self.parts(table)
        return [
            part for part, hits in zip(parts, table.layout.hits(parts, wanted)) if hits
        ]

    def paths(self) -> set[str]:
        """Return the paths of all parts in use. This version references no other data."""
        return {part.path for parts in self.tables.values() for part in parts}

    def adopted_paths(self) -> set[str]:
        return {
            part.path
            for parts in self.tables.values()
            for part in parts
            if part.adopted_from
        }

    def greatest_key(self, table: StoredTable) -> int | None:
        """Return the maximum integer layout key from part metadata, without scanning data."""
        return max((part.high for part in self.parts(table)), default=None)

    def read(
        self, table: StoredTable, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given `parts`."""
        paths_by_source = defaultdict(list)
        for part in self.parts(table) if parts is None else parts:
            paths_by_source[part.adopted_from].append(part.path)
        scans = [
            self._scan(table.schema, *paths, table=source)
            for source, paths in paths_by_source.items()
        ]
        return reduce(DataFrame.union, scans) if scans else self._scan(table.schema)

    def read_range(
        self, table: StoredTable, low: int | date, high: int | date
    ) -> DataFrame:
        """Read the rows whose layout key is between `low` and `high`, inclusive."""
        min_position = table.layout.position_of(low)
        max_position = table.layout.position_of(high)
        parts = [
            part
            for part in self.parts(table)
            if part.high >= min_position and part.low <= max_position
        ]
        return self.read(table, parts).where(table.layout.between(low, high))

    def read_near(self, table: StoredTable, wanted: DataFrame) -> DataFrame:
        """Read all rows of the parts that may contain a layout key from `wanted`."""
        return self.read(table, self.parts_near(table, wanted))

    def unseen(
        self, table: StoredTable, df: DataFrame, distinct: bool = False
    ) -> DataFrame:
        """Return rows whose layout key is not yet in the table, deduplicated if `distinct`."""
        key = table.layout.key
        matching_parts = self.parts_near(table, df)
        candidates_df = df.distinct() if distinct else df
        if not matching_parts:
            return candidates_df
        range_filter = table.layout.between(*df.agg(F.min(key), F.max(key)).first())
        existing_df = prefilter_join_keys(
            self.read(table, matching_parts).where(range_filter), df, key
        )
        return candidates_df.join(existing_df, key, "anti").select(*df.columns)


class Transaction(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers."""

    def __init__(self, path: str, base: Version) -> None:
        super().__init__(base.spark, base.number + 1, dict(base.tables))
        self.path = path
        self.written_folders: list[str] = []

    def adopt(self, table: StoredTable, path: str) -> None:
        """Initialize a table as a shallow clone of a Parquet table, which may be partitioned.

        The source files are never modified or deleted, and must not be moved.
        """
        parts = table.layout.describe(self._scan(table.schema, path, table=path))
        self.tables[table.name] = sorted(
            part._replace(adopted_from=path) for part in parts
        )

    def replace(
        self,
        table: StoredTable,
        df: DataFrame,
        parts: Sequence[Part] | None = None,
        tasks: int | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table, or only the given `parts`, with `df` and return the written rows.

        Set `arranged` to skip the shuffle when `df` is already partitioned for the layout.
        """
        retained_parts = (
            [] if parts is None else sorted(set(self.parts(table)) - set(parts))
        )
        df = (
            table.conform(df)
            if arranged
            else table.layout.arrange(table.conform(df), tasks)
        )
        folder = folders.new_folder(self.spark, self.path, table.name)
        self.written_folders.append(folder)
        new_parts = table.layout.write(df, folder, retained_parts)
        if not new_parts:
            folders.discard(self.spark, folder)
        self.tables[table.name] = sorted(retained_parts + new_parts)
        logger.info(
            "%s: wrote %d parts and kept %d",
            table.name,
            len(new_parts),
            len(retained_parts),
        )
        return self.read(table, new_parts)

    def append(
        self, table: StoredTable, df: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Append `df` and return the written rows."""
        if isinstance(table.layout, Unsorted):
            self._merge_small_parts(table)
        return self.replace(table, df, parts=[], arranged=arranged)

    def admit(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, then append and return the rows whose key is not yet in the table."""
        return self.append(table, self.unseen(table, table.conform(df), distinct=True))

    def rewrite(self, table: StoredTable, keys_df: DataFrame, transform: Edit) -> None:
        """Rewrite only the parts that may contain a key from `keys_df`, applying `transform`."""
        affected_parts = self.parts_near(table, keys_df)
        self.replace(table, transform(self.read(table, affected_parts)), affected_parts)

    def fold(self, table: StoredTable, df: DataFrame, combine: Edit) -> None:
        """Upsert partial aggregates, using `combine` to merge them with the stored ones."""
        self.rewrite(
            table, df, lambda existing_df: combine(existing_df.unionByName(df))
        )

    def update(self, table: StoredTable, updates_df: DataFrame, resolve: Edit) -> None:
        """Rewrite the affected parts of a clustered table, shuffling their rows only once.

        `resolve` receives those rows left-joined to `updates_df`, which has one row per key, and
        must not modify the key.
        """
        affected_parts = self.parts_near(table, updates_df)
        if affected_parts:
            row_count = sum(part.rows for part in affected_parts)
            joined_df = join_range_partitioned(
                self.read(table, affected_parts),
                updates_df,
                table.layout.key,
                row_count,
            )
            self.replace(table, resolve(joined_df), affected_parts, arranged=True)

    def compact(self, table: StoredTable, rows_per_file: int) -> None:
        """Compact a clustered table into globally sorted files that average at least half full.

        Does nothing if the table is already compacted.
        """
        parts = self.parts(table)
        row_counts = [part.rows for part in parts]
        is_sorted = all(left.high <= right.low for left, right in pairwise(parts))
        within_file_limit = len(parts) <= 1 + 2 * sum(row_counts) / rows_per_file
        if not (
            is_sorted
            and within_file_limit
            and max(row_counts, default=0) <= rows_per_file
        ):
            # Each task leaves one partially filled file, so cap tasks at the number of full files.
            tasks = max(
                1,
                min(
                    choose_task_count(self.spark, sum(row_counts)),
                    sum(row_counts) // rows_per_file,
                ),
            )
            target_table = replace(
                table, layout=replace(table.layout, max_file_rows=rows_per_file)
            )
            self.replace(target_table, self.read(table), tasks=tasks)

    def drop_below(self, table: StoredTable, key: int) -> None:
        """Drop the parts whose keys are all less than `key`."""
        self.tables[table.name] = [
            part for part in self.parts(table) if part.high >= key
        ]

    def drop(self, table: StoredTable) -> None:
        self.tables.pop(table.name, None)

    def _merge_small_parts(self, table: StoredTable) -> None:
        small_parts = [
            part for part in self.parts(table) if part.rows < SMALL_PART_ROWS
        ]
        if len(small_parts) > MAX_SMALL_PARTS:
            parts_to_merge = small_parts[: MAX_SMALL_PARTS + 1]
            tasks = ceil(sum(part.rows for part in parts_to_merge) / SMALL_PART_ROWS)
            self.replace(table, self.read(table, parts_to_merge), parts_to_merge, tasks)


class Store:
    """Versioned tables under `path` on shared storage, or in scratch space by default.

    Replaced files are kept for `retention` so that active readers can finish. After that, a later
    commit deletes those written by this instance, and `clean_up` finds the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        retention: timedelta = RETENTION,
    ) -> None:
        self.spark = spark
        self.path = path or scratch_folder(spark, "store")
        self.retention = retention
        self._versions = f"{self.path}/versions"
        self._current = Version(spark, 0, {})
        self._written: set[str] = set()
        self._retired: deque[tuple[float, set[str]]] = deque()

    def current(self) -> Version:
        """Return the latest committed version."""
        if (
            folders.get_latest_record_number(self.spark, self._versions)
            != self._current.number
        ):
            self._current = self._version(
                *folders.read_latest_record(self.spark, self._versions)
            )
        return self._current

    def is_new(self) -> bool:
        """Return True if no version has been committed yet."""
        return self.current().number == 0

    def read(self, table: StoredTable) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self.current()
        txn = Transaction(self.path, base)
        try:
            yield txn
            if self.current().number != base.number:
                raise ConcurrentChangeError(
                    f"{self.path} has moved on from version {base.number}"
                )
        except Exception:
            self._abandon(txn)
            raise
        if txn.tables != base.tables:
            try:
                folders.publish_record(
                    self.spark, self._versions, txn.number, txn.tables
                )
            except FileExistsError as exc:
                self._abandon(txn)
                raise ConcurrentChangeError(
                    f"another writer published {exc} first"
                ) from exc
            logger.info("published version %d of %s", txn.number, self.path)
            self._retire(base, txn)

    def unused_paths(self) -> list[str]:
        """Return the paths of parts that no version has referenced within the retention period.

        Excludes adopted files and files that never appeared in a manifest.
        """
        commit_times = folders.get_record_timestamps(self.spark, self._versions)
        cutoff = time() - self.retention.total_seconds()
        expired = {
            number
            for number, next_number in pairwise(commit_times)
            if commit_times[next_number] <= cutoff
        }
        tracked_paths, protected_paths = set(), set()
        for number in commit_times:
            version = self._version(
                number, folders.read_record(self.spark, self._versions, number)
            )
            tracked_paths |= version.paths()
            protected_paths |= (
                version.adopted_paths() if number in expired else version.paths()
            )
        return [
            path
            for path in sorted(tracked_paths - protected_paths)
            if folders.exists(self.spark, path)
        ]

    def clean_up(self) -> list[str]:
        """Delete unused parts written by this process and return the remaining unused paths."""
        return [
            path
            for path in self.unused_paths()
            if not folders.discard(self.spark, path)
        ]

    def _version(self, number: int, manifest: dict) -> Version:
        tables = {
            name: [Part(*part) for part in parts] for name, parts in manifest.items()
        }
        return Version(self.spark, number, tables)

    def _abandon(self, change: Transaction) -> None:
        for folder in change.written_folders:
            folders.discard(self.spark, folder)

    def _retire(self, base: Version, change: Transaction) -> None:
        """Queue the paths made obsolete by `change`, and delete those past the retention period."""
        self._written.update(change.written_folders)
        replaced = base.paths() - change.paths()
        obsolete = {
            path
            for path in replaced
            if folders.find_outermost_ancestor(path, self._written)
        }
        in_use = {
            folders.find_outermost_ancestor(path, self._written)
            for path in change.paths()
        }
        obsolete |= self._written - in_use
        # The manifest is the only record of parts written by other runs. Keep it while they remain.
        if replaced - base.adopted_paths() <= obsolete:
            obsolete.add(folders.record_path(self._versions, base.number))
        self._written &= in_use
        self._retired.append((monotonic() + self.retention.total_seconds(), obsolete))
        while self._retired and self._retired[0][0] <= monotonic():
            for path in self._retired.popleft()[1]:
                folders.discard(self.spark, path)
