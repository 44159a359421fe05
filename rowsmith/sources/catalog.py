"""Spark catalog namespaces and tables, with constraint validation on insert.

Every table is an external Parquet table in a new directory. Dropping a table removes it from the
catalog and deletes its files only if this process wrote them, so a mistyped name cannot destroy
data and files left by an interrupted run cannot block the next. Concurrent writes to a table are
not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from graphlib import TopologicalSorter
from itertools import starmap
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.times import resolve_load_time, timestamp_literal
from rowsmith.operators.loading import (
    assign_identity,
    bind_columns,
    validate_insert,
    last_identity,
)
from rowsmith.operators.numbering import (
    is_dense_sequence,
    add_unordered_row_numbers,
    add_ordered_row_numbers,
)
from rowsmith.sources.definitions import Field, TableDefinition, quote_identifier
from rowsmith.sources.folders import new_folder, read_parquet, release
from rowsmith.sources.layouts import Clustered
from rowsmith.sources.scratch import scratch_root, snapshot

# Marks a namespace as created by this library. Namespaces without this comment are never dropped.
NAMESPACE_COMMENT = "Built by rowsmith"
# Table property holding a space-separated list of referenced tables.
REFERENCES_PROPERTY = "rowsmith.references"


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class UnownedObjectError(RuntimeError):
    """Raised when dropping a namespace or table that this library did not create."""


class ReferencedTableError(RuntimeError):
    """Raised when dropping a table that another table still references."""


def unique_name(label: str) -> str:
    """Append a UUID to `label` to avoid name collisions between concurrent runs."""
    return f"{label}_{uuid4().hex}"


@dataclass(frozen=True)
class Table:
    """A catalog table that validates inserted rows against its definition."""

    namespace: Namespace
    definition: TableDefinition

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def name(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return quote_identifier(self.namespace.name, self.definition.name)

    def read(self) -> DataFrame:
        """Read the table, stripping table-only column metadata such as lengths and defaults."""
        # Sessions cache file listings, so refresh to pick up appends from other sessions.
        self.spark.catalog.refreshTable(self.name)
        columns = (
            F.col(quote_identifier(name)).alias(name, metadata={})
            for name in self.definition.columns
        )
        return self.spark.table(self.name).select(*columns)

    def insert(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        load_time: datetime | None = None,
        repeatable: bool = False,
        order_by: str | None = None,
    ) -> None:
        """Append rows, or raise `ConstraintError` and write nothing.

        Values bind to `columns` by position, or by name if it is omitted. Identity keys are
        generated in `order_by` order, or in arbitrary order by default. Explicit identity values
        are rejected unless `order_by` is the identity column. The input is snapshotted so that
        validation and the write see the same rows, unless it is `repeatable` (deterministic when
        recomputed). For clustered tables, each insert is sorted by the clustering key.
        """
        definition = self.definition
        df = bind_columns(df, definition, columns)
        identity_col = definition.identity and definition.identity.column
        if identity_col in df.columns and order_by != identity_col:
            raise ValueError(
                f"{definition.name} assigns {identity_col} itself and takes no values for it"
            )
        table_df = self.read()
        existing_df = table_df if table_df.inputFiles() else None
        if identity_col and not order_by:
            df = add_unordered_row_numbers(df, identity_col)
        elif not repeatable:
            df = snapshot(df)
        if identity_col and order_by:
            df = _add_row_numbers(df, order_by, identity_col)
        if definition.identity:
            last_id = (
                None
                if existing_df is None
                else last_identity(existing_df, definition.identity)
            )
            df = assign_identity(df, definition.identity, last_id)
        parent_keys = {
            column: Table(self.namespace, parent).read().select(*parent.primary_key)
            for column, parent in definition.foreign_keys.items()
        }
        df = validate_insert(
            df, definition, existing_df, parent_keys, resolve_load_time(load_time)
        )
        if cluster_key := definition.clustered_by:
            layout = Clustered(
                cluster_key, unique=definition.primary_key == (cluster_key,)
            )
            df = layout.arrange(df, tasks=None).sortWithinPartitions(cluster_key)
        self._append(df)

    def insert_values(
        self,
        values: Sequence[Sequence],
        columns: Sequence[str],
        load_time: datetime | None = None,
    ) -> None:
        """Append literal rows, binding values to `columns` by position."""

        def to_literal(value: object, name: str) -> Column:
            return (
                timestamp_literal(value)
                if isinstance(value, datetime)
                else F.lit(value)
            ).alias(name)

        structs = [
            F.struct(*starmap(to_literal, zip(row, columns, strict=True)))
            for row in values
        ]
        if structs:
            values_df = self.spark.tvf.inline(F.array(*structs))
            self.insert(values_df, columns, load_time, repeatable=True)

    def _append(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)


def _add_row_numbers(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    if is_dense_sequence(df, order_by):
        return df.withColumn(output_col, F.col(order_by))
    # Tie-breaking is nondeterministic, so materialize the row numbers.
    return snapshot(add_ordered_row_numbers(df, [order_by], output_col))


@dataclass(frozen=True)
class SessionTable(Table):
    """A session-scoped table, exposed as a temporary view over files in scratch space.

    Unlike a view over a query, it is materialized and does not reflect later source changes.
    """

    folder: str

    @property
    def name(self) -> str:
        return quote_identifier(self.definition.name)

    def read(self) -> DataFrame:
        """Read the table's files directly, in case another thread has replaced its view."""
        return read_parquet(self.spark, self.definition.schema, self.folder)

    def drop(self) -> None:
        """Drop the temporary view. DataFrames already read from the table remain valid."""
        self.spark.catalog.dropTempView(self.definition.name)

    def _append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder)
        self.read().createOrReplaceTempView(self.name)


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace that stores table files under `root`, or in scratch space by default."""

    spark: SparkSession
    name: str
    root: str | None = None

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(quote_identifier(self.name))

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(quote_identifier(self.name, name))

    def table_names(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.name)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def table_folder(self, name: str) -> str:
        """Return the table's storage location."""
        return unquote(self._details(name)["Location"])

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.name)} COMMENT :mark LOCATION :folder",
            {"mark": NAMESPACE_COMMENT, "folder": self._new_folder("namespace")},
        )

    def drop(self, keep_files: bool = False) -> None:
        """Drop the namespace if it exists, dropping child tables before their parents."""
        if not self.exists():
            return
        if (
            self.spark.catalog.getDatabase(quote_identifier(self.name)).description
            != NAMESPACE_COMMENT
        ):
            raise UnownedObjectError(
                f"namespace {self.name} was not created by this library"
            )
        references = self._references()
        for name in reversed(list(TopologicalSorter(references).static_order())):
            if name in references:
                self._drop_table(name, keep_files)
        self.spark.sql(f"DROP NAMESPACE {quote_identifier(self.name)}")

    def create_table(
        self, definition: TableDefinition, location: str | None = None
    ) -> Table:
        """Create a table with the declared types and defaults.

        The table starts empty unless `location` points to existing table files to re-register.
        """
        if definition.covering:
            raise ValueError(
                f"{definition.name} declares copies, so it must be an IndexedTable"
            )
        self._require_free(definition.name)
        table = Table(self, definition)
        columns_ddl = ", ".join(column.ddl for column in definition.fields)
        self.spark.sql(
            f"CREATE TABLE {table.name} ({columns_ddl}) USING parquet LOCATION :folder "
            f"TBLPROPERTIES ('{REFERENCES_PROPERTY}' = :parents)",
            {
                "folder": location or self._new_folder(definition.name, create=True),
                "parents": " ".join(
                    parent.name for parent in definition.foreign_keys.values()
                ),
            },
        )
        return table

    def select_into(
        self, name: str, df: DataFrame, parent_tables: Sequence[str] = ()
    ) -> Table:
        """Create a table from a DataFrame's schema and rows (CREATE TABLE AS SELECT).

        `parent_tables` cannot be dropped before this table. Key constraints are not validated.
        """
        self._require_free(name)
        fields = tuple(Field(column, data_type) for column, data_type in df.dtypes)
        table = Table(self, TableDefinition(name, fields))
        writer = (
            df.writeTo(table.name)
            .using("parquet")
            .option("path", self._new_folder(name))
        )
        writer.tableProperty(REFERENCES_PROPERTY, " ".join(parent_tables)).create()
        return table

    def drop_table(self, name: str, keep_files: bool = False) -> None:
        """Drop a table if it exists. With `keep_files`, DataFrames read from it remain valid."""
        if not self.has_table(name):
            return
        dependents = [
            child
            for child, parents in self._references().items()
            if name.lower() in parents
        ]
        if dependents:
            raise ReferencedTableError(
                f"{name} cannot be dropped before {', '.join(dependents)}"
            )
        self._drop_table(name, keep_files)

    def session_table(self, definition: TableDefinition) -> SessionTable:
        """Create an empty session table, replacing any with the same name."""
        folder = new_folder(
            self.spark, scratch_root(self.spark), definition.name, create=True
        )
        table = SessionTable(self, definition, folder)
        table.read().createOrReplaceTempView(table.name)
        return table

    @contextmanager
    def scratch_table(self, definition: TableDefinition) -> Iterator[Table]:
        """Yield a uniquely named table and drop it on exit, even after an error.

        Its files stay in scratch space, so DataFrames remain valid until the application ends.
        """
        name = unique_name(definition.name)
        try:
            yield replace(self, root=None).create_table(replace(definition, name=name))
        finally:
            if self.has_table(name):
                self._drop_table(name, keep_files=True)

    def _drop_table(self, name: str, keep_files: bool) -> None:
        qualified_name = quote_identifier(self.name, name)
        details = self._details(name)
        if details.get("Type") != "EXTERNAL":
            raise UnownedObjectError(
                f"{qualified_name} was not created by this library"
            )
        self.spark.sql(f"DROP TABLE {qualified_name}")
        if not keep_files:
            release(self.spark, unquote(details["Location"]))

    def _references(self) -> dict[str, set[str]]:
        """Map each table to its declared parent tables, excluding self-references."""
        references = {}
        for name in self.table_names():
            properties = self.spark.sql(
                f"SHOW TBLPROPERTIES {quote_identifier(self.name, name)}"
            ).collect()
            references[name] = set(
                dict(properties).get(REFERENCES_PROPERTY, "").lower().split()
            ) - {name}
        return references

    def _details(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_identifier(self.name, name)}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}

    def _require_free(self, name: str) -> None:
        if self.has_table(name):
            raise TableExistsError(
                f"{quote_identifier(self.name, name)} already exists"
            )

    def _new_folder(self, label: str, create: bool = False) -> str:
        return new_folder(
            self.spark, self.root or scratch_root(self.spark), label, create
        )


def current_namespace(spark: SparkSession) -> Namespace:
    """Return the namespace the session uses to resolve unqualified names."""
    return Namespace(spark, spark.catalog.currentDatabase())


@contextmanager
def scratch_namespace(spark: SparkSession, label: str) -> Iterator[Namespace]:
    """Yield a uniquely named namespace and drop it on exit, even after an error.

    Its files stay in scratch space, so DataFrames remain valid until the application ends.
    """
    namespace = Namespace(spark, unique_name(label))
    try:
        namespace.create()
        yield namespace
    finally:
        namespace.drop(keep_files=True)
