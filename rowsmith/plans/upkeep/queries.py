"""Named queries that run the table maintenance jobs on a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.slicing import SLICE_COLUMN, RangeBounds
from rowsmith.plans.logins.tables import EMPLOYEE_LOG, EMPLOYEES
from rowsmith.plans.sales.tables import CUSTOMERS, PRODUCTS, SALES
from rowsmith.sources.catalog import (
    Namespace,
    ReferencedTableError,
    Table,
    scratch_namespace,
)
from rowsmith.sources.definitions import TableDefinition
from rowsmith.sources.folders import get_data_size
from rowsmith.sources.indexed import IndexedTable
from rowsmith.sources.inputs import read_input, stream_input
from rowsmith.sources.scratch import scratch_folder
from rowsmith.sources.store import Store
from rowsmith.streaming.capture import EventCapture

_SALE_SUMMARY_COLUMNS = ("sale_id", "customer_id", "sale_date", "total_amount")

CLUSTERED_EMPLOYEES = replace(EMPLOYEES.unchecked(), clustered_by="employee_id")
CLUSTERED_LOG = replace(EMPLOYEE_LOG.unchecked(), clustered_by="log_id")
INDEXED_SALES = replace(
    SALES.unchecked(),
    clustered_by="sale_id",
    covering={"customer_id": _SALE_SUMMARY_COLUMNS, "sale_date": _SALE_SUMMARY_COLUMNS},
)


def declared_table_layouts(
    spark: SparkSession,
    sf_dir: str,
    lower_id: int = 0,
    upper_id: int = 100,
    lower_date: date = date(2023, 11, 30),
    upper_date: date = date(2023, 12, 31),
) -> DataFrame:
    """Load two tables with declared layouts in two inserts each, then run key range lookups."""
    store = Store(spark)

    def load_table(definition: TableDefinition) -> IndexedTable:
        table = IndexedTable(store, definition)
        df = read_input(spark, sf_dir, definition.name)
        is_even = (F.col(definition.clustered_by) % 2).eqNullSafe(0)
        table.insert(df.where(is_even))
        table.insert(df.where(~is_even))
        return table

    def lookup_range(table: IndexedTable, key: str, *bounds: int | date) -> DataFrame:
        labels = {
            "lookup_key": F.lit(key),
            "row_id": F.col(table.definition.clustered_by),
        }
        return table.lookup(key, *bounds).withColumns(labels)

    employees = load_table(CLUSTERED_EMPLOYEES)
    sales = load_table(INDEXED_SALES)
    results = [
        lookup_range(employees, "employee_id", lower_id, upper_id),
        lookup_range(sales, "customer_id", lower_id, upper_id),
        lookup_range(sales, "sale_date", lower_date, upper_date),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    ).select(
        "lookup_key", "row_id", "user_name", "customer_id", "sale_date", "total_amount"
    )


def login_log_compaction(
    spark: SparkSession,
    sf_dir: str,
    rows_per_file: int = 100_000,
    retention_hours: float = 0,
) -> DataFrame:
    """Append the log by month, compact it, vacuum old files and return rows with file numbers."""
    logins = read_input(spark, sf_dir, "employee_log")
    month = F.month("last_login")
    table = IndexedTable(Store(spark), CLUSTERED_LOG)
    for (month_number,) in logins.select(month).distinct().collect():
        table.insert(logins.where(month.eqNullSafe(month_number)))
    table.compact(rows_per_file)

    store = Store(spark, table.store.path, timedelta(hours=retention_hours))
    store.clean_up()
    file_bounds = RangeBounds(
        F.col("log_id"), [part.high for part in store.current().parts(table.base)]
    )
    file_count, _ = get_data_size(spark, store.path)
    return file_bounds.label(store.read(table.base)).select(
        *logins.columns,
        (F.col(SLICE_COLUMN) + 1).cast("bigint").alias("file_no"),
        F.lit(file_count).cast("bigint").alias("stored_files"),
    )


def star_schema_teardown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the star schema, drop it by name and report each step's outcome and remaining data."""
    tables, report = (PRODUCTS, CUSTOMERS, SALES), []
    with scratch_namespace(spark, "star") as scratch:
        for table in tables:
            parents = [parent.name for parent in table.foreign_keys.values()]
            scratch.select_into(
                table.name, read_input(spark, sf_dir, table.name), parents
            )
        namespace = Namespace(spark, scratch.name)
        table_paths = {
            table.name: namespace.table_folder(table.name) for table in tables
        }
        # A target of None drops the whole namespace.
        targets = [
            PRODUCTS.name,
            CUSTOMERS.name,
            SALES.name,
            SALES.name,
            PRODUCTS.name,
            None,
            None,
        ]
        for step_no, target in enumerate(targets, 1):
            outcome = _try_drop_table(namespace, target)
            for table in tables:
                table_exists = namespace.exists() and namespace.has_table(table.name)
                row_count = (
                    Table(namespace, table).read().count() if table_exists else None
                )
                _, size_bytes = get_data_size(spark, table_paths[table.name])
                report.append((step_no, table.name, outcome, row_count, size_bytes))
    schema = "step_no int, table_name string, outcome string, row_count bigint, stored_bytes bigint"
    return spark.createDataFrame(report, schema)


def _try_drop_table(namespace: Namespace, table_name: str | None) -> str:
    if not namespace.exists() or (table_name and not namespace.has_table(table_name)):
        return "absent"
    try:
        if table_name:
            namespace.drop_table(table_name)
        else:
            namespace.drop()
    except ReferencedTableError:
        return "refused"
    return "dropped"


def stream_capture_teardown(
    spark: SparkSession,
    sf_dir: str,
    database: str = "appdb",
    other_database: str = "tallybook",
) -> DataFrame:
    """Drop and recreate one capture while another runs, reporting both states after each step."""
    get_capture = partial(EventCapture, spark, scratch_folder(spark, "captures"))
    report = []
    databases = [database, other_database]

    def create(name: str) -> None:
        get_capture(name).create(name)

    def start(name: str) -> None:
        trace = stream_input(spark, sf_dir, "trace_events")
        get_capture(name).start(trace, every="200 milliseconds").processAllAvailable()

    def stop(name: str) -> None:
        get_capture(name).stop()

    def drop(name: str) -> None:
        get_capture(name).drop()

    steps: list[tuple[list[str], list[Callable[[str], None]]]] = [
        (databases, [create, start]),
        ([database], [drop]),
        ([database], [drop]),
        ([database], [create]),
        ([database], [start]),
        (databases, [stop]),
        (databases, [drop]),
    ]
    try:
        for step_no, (names, actions) in enumerate(steps, 1):
            for name, action in product(names, actions):
                action(name)
            for name in databases:
                stats = (
                    get_capture(name)
                    .stored_events()
                    .agg(F.count("*"), F.max("ts"))
                    .first()
                )
                report.append((step_no, name, get_capture(name).state(), *stats))
    finally:
        for name in databases:
            stop(name)
    schema = (
        "step_no int, capture_name string, capture_state string, stored_rows bigint"
    )
    return spark.createDataFrame(report, f"{schema}, last_ts timestamp_ntz")
