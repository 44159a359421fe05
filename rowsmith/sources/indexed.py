"""Tables that maintain the clustering and covering copies declared in their definition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import resolve_load_time
from rowsmith.operators.loading import bind_columns, validate_insert
from rowsmith.operators.slicing import choose_task_count
from rowsmith.sources.covering import CoveringCopy
from rowsmith.sources.definitions import TableDefinition
from rowsmith.sources.layouts import Clustered
from rowsmith.sources.store import Store, StoredTable


class IndexedTable:
    """A stored table. Each insert is sorted separately and committed with all covering copies."""

    def __init__(self, store: Store, definition: TableDefinition) -> None:
        name = definition.name
        cluster_key = definition.clustered_by
        if not cluster_key or definition.identity or definition.foreign_keys:
            raise ValueError(
                f"{name} needs a clustered key, and no identity or foreign keys"
            )
        self.store, self.definition = store, definition
        is_unique = definition.primary_key == (cluster_key,)
        is_date = definition[cluster_key].type == "date"
        self.base = StoredTable(
            name, definition.schema, Clustered(cluster_key, is_unique, is_date, True)
        )
        self.copies = {
            index_key: CoveringCopy.of(
                self.base, definition, f"{name}_by_{index_key}", index_key, include
            )
            for index_key, include in definition.covering.items()
        }

    def insert(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        load_time: datetime | None = None,
    ) -> None:
        """Append rows, or raise `ConstraintError`. `df` must be deterministic when recomputed."""
        with self.store.change() as txn:
            is_initial_load = not txn.has(self.base)
            bound_df = bind_columns(df, self.definition, columns)
            existing_df = None if is_initial_load else txn.read(self.base)
            df = validate_insert(
                bound_df, self.definition, existing_df, {}, resolve_load_time(load_time)
            )
            inserted_df = txn.replace(
                self.base, df, [], choose_task_count(txn.spark, df.count())
            )
            for copy in self.copies.values():
                if is_initial_load:
                    copy.rebuild(txn)
                else:
                    copy.follow(txn, inserted_df)

    def read(self) -> DataFrame:
        return self.store.read(self.base)

    def lookup(
        self, key: str, lower_bound: int | date, upper_bound: int | date
    ) -> DataFrame:
        """Return rows where `lower_bound` < `key` <= `upper_bound`, using file pruning.

        A clustering key lookup returns all columns; a covering key lookup returns only that copy's
        columns. Falls back to scanning the base table if the copy has been dropped.
        """
        version = self.store.current()
        if key == self.definition.clustered_by:
            df = version.read_range(self.base, lower_bound, upper_bound)
        elif (copy := self.copies[key]).exists(version):
            df = copy.read_range(version, lower_bound, upper_bound)
        else:
            df = copy.rows.conform(version.read(self.base)).where(
                F.col(key) <= upper_bound
            )
        return df.where(F.col(key) > lower_bound)

    def rebuild_copy(self, key: str) -> None:
        with self.store.change() as txn:
            self.copies[key].rebuild(txn)

    def drop_copy(self, key: str) -> None:
        with self.store.change() as txn:
            self.copies[key].drop(txn)

    def compact(self, rows_per_file: int) -> None:
        """Merge all inserts into one sorted run of files, unless already compacted."""
        with self.store.change() as txn:
            txn.compact(self.base, rows_per_file)
