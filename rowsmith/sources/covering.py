"""Covering copies: projections of a stored table, clustered by a secondary key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from rowsmith.operators.bags import subtract_small_multiset
from rowsmith.operators.slicing import choose_task_count
from rowsmith.sources.definitions import TableDefinition
from rowsmith.sources.layouts import Clustered
from rowsmith.sources.store import Transaction, StoredTable, Version


@dataclass(frozen=True)
class CoveringCopy:
    """A covering index on `base`, committed in the same transaction so it is never stale.

    Base table changes would touch all of the copy's files. They are instead recorded in two small
    change tables with the same sort order and merged on read until the next rebuild.
    """

    base: StoredTable
    rows: StoredTable

    @classmethod
    def of(
        cls,
        base: StoredTable,
        definition: TableDefinition,
        name: str,
        key: str,
        include: Sequence[str],
    ) -> CoveringCopy:
        """Define a copy of `base` containing the clustering `key` and the `include` columns."""
        fields = tuple(definition[column] for column in dict.fromkeys([key, *include]))
        layout = Clustered(key, unique=False, dated=definition[key].type == "date")
        return cls(
            base, StoredTable(name, TableDefinition(name, fields).schema, layout)
        )

    @cached_property
    def added(self) -> StoredTable:
        return self._pending("added")

    @cached_property
    def removed(self) -> StoredTable:
        return self._pending("removed")

    def exists(self, version: Version) -> bool:
        return version.has(self.rows)

    def rebuild(self, txn: Transaction) -> None:
        """Rewrite the copy from the base table and clear its pending changes."""
        self.drop(txn)
        num_tasks = choose_task_count(
            txn.spark, sum(part.rows for part in txn.parts(self.base))
        )
        txn.replace(self.rows, txn.read(self.base), tasks=num_tasks)

    def drop(self, txn: Transaction) -> None:
        for table in (self.rows, self.added, self.removed):
            txn.drop(table)

    def follow(
        self, txn: Transaction, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Record base table inserts and deletes. The cost depends only on the changed rows."""
        if self.exists(txn):
            txn.append(self.added, added)
            if removed is not None:
                txn.append(self.removed, removed)

    def read(self, version: Version) -> DataFrame:
        return self._resolve(version, version.read)

    def read_range(
        self, version: Version, low: int | date, high: int | date
    ) -> DataFrame:
        """Read rows with keys from `low` to `high`, pruning files outside that range."""
        return self._resolve(version, partial(version.read_range, low=low, high=high))

    def read_near(self, version: Version, wanted: DataFrame) -> DataFrame:
        """Read all current rows for the keys in `wanted`. Other keys may be incomplete or stale."""
        return self._resolve(version, partial(version.read_near, wanted=wanted))

    def _resolve(
        self, version: Version, read_table: Callable[[StoredTable], DataFrame]
    ) -> DataFrame:
        df = read_table(self.rows)
        if version.parts(self.added):
            df = df.union(read_table(self.added))
        return (
            subtract_small_multiset(df, read_table(self.removed))
            if version.parts(self.removed)
            else df
        )

    def _pending(self, change_type: str) -> StoredTable:
        layout = replace(self.rows.layout, overlapping=True)
        return StoredTable(f"{self.rows.name}_{change_type}", self.rows.schema, layout)
