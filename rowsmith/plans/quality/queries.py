"""Data quality checks as named queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.times import timestamp_literal
from rowsmith.operators import constraints
from rowsmith.operators.frequent import find_heavy_hitters
from rowsmith.operators.gaps import find_gaps
from rowsmith.operators.joins import distinct_after_join
from rowsmith.plans.defaults import LOAD_TIME
from rowsmith.plans.logins.tables import MAX_NOTES_LENGTH
from rowsmith.plans.quality.tables import PEOPLE, LOG_WITH_DEFAULTS
from rowsmith.plans.warehouse.staging import PRICE_CEILING
from rowsmith.sources.catalog import current_namespace
from rowsmith.sources.inputs import read_input, read_inputs

ROW_ID_COLUMNS = {
    "employees": "employee_id",
    "employee_log": "log_id",
    "login_feed": "change_id",
    "sale_landing": "line_id",
    "star_customers": "customer_id",
    "trace_events": "event_id",
}
REQUIRED_COLUMNS = {
    "login_feed": ["employee_id"],
    "sale_landing": ["product_id", "sold_at", "quantity", "total_amount"],
}
# Child table, key column and parent table.
FOREIGN_KEYS = [
    ("login_feed", "employee_id", "employees"),
    ("sale_landing", "product_id", "star_products"),
    ("sale_landing", "customer_id", "star_customers"),
]
# Columns that jobs use as join and grouping keys.
SHUFFLE_KEYS = [
    ("employee_log", "employee_id"),
    ("trace_events", "session_id"),
    ("trace_events", "query_hash"),
]


def _union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, recording each row's source label in `label_column`."""
    labeled = (
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.union, labeled)


def not_null_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find nulls in the required columns of the incoming tables."""
    violations = {
        table: constraints.find_missing_values(
            read_input(spark, sf_dir, table), ROW_ID_COLUMNS[table], columns
        )
        for table, columns in REQUIRED_COLUMNS.items()
    }
    return _union_with_labels("source_table", violations).distinct()


def primary_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find warehouse product ids that are null, duplicated or already in the product dimension."""
    batch, existing = read_inputs(spark, sf_dir, "warehouse_products", "star_products")
    return constraints.find_key_conflicts(batch, existing, ["product_id"])


def foreign_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming rows whose foreign keys have no matching parent row."""
    violations = {}
    for child, key, parent in FOREIGN_KEYS:
        orphans = constraints.orphans(*read_inputs(spark, sf_dir, child, parent), key)
        violations[f"{child}.{key}"] = orphans.select(
            F.col(ROW_ID_COLUMNS[child]).alias("row_id"),
            F.col(key).alias("missing_key"),
        )
    return distinct_after_join(_union_with_labels("child_column", violations))


def varchar_length_check(
    spark: SparkSession, sf_dir: str, max_length: int = MAX_NOTES_LENGTH
) -> DataFrame:
    """Find login feed changes whose notes exceed `max_length`."""
    feed = read_input(spark, sf_dir, "login_feed")
    violations = constraints.find_length_violations(
        feed, "change_id", "notes", max_length
    )
    return violations.withColumnRenamed("length", "note_length").distinct()


def load_guards(
    spark: SparkSession, sf_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Report which loads have pending or invalid rows. Each check stops at its first match."""
    feed, products, landing = read_inputs(
        spark, sf_dir, "login_feed", "warehouse_products", "sale_landing"
    )
    return constraints.check_non_empty(
        {
            "new_logins": feed.where(F.isnull("log_id")),
            "login_updates": feed.where(F.isnotnull("log_id")),
            "cheap_products": products.where(F.col("price") < F.lit(PRICE_CEILING)),
            "future_sales": landing.where(
                F.col("sold_at") > timestamp_literal(load_time)
            ),
        }
    )


def identity_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the log and trace id sequences left by failed inserts and lost events."""
    ids = {
        table: read_input(spark, sf_dir, table).select(
            F.col(ROW_ID_COLUMNS[table]).alias("id")
        )
        for table in ("employee_log", "trace_events")
    }
    return find_gaps(_union_with_labels("source_table", ids), ["source_table"], "id")


def approx_hot_keys(
    spark: SparkSession, sf_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate which employee, session and query keys are frequent enough to cause data skew."""
    hot_keys = {
        f"{table}.{column}": find_heavy_hitters(
            read_input(spark, sf_dir, table), column, min_share
        ).select(F.col("value").cast("string").alias("key_value"), "estimated_rows")
        for table, column in SHUFFLE_KEYS
    }
    return _union_with_labels("source_column", hot_keys)


def identity_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append customers, then employees, to a table whose identity continues across appends."""
    with current_namespace(spark).scratch_table(PEOPLE) as people:
        for table in ("star_customers", "employees"):
            source_keys = read_input(spark, sf_dir, table).select(
                F.lit(table), ROW_ID_COLUMNS[table]
            )
            people.insert(source_keys, ["source_table", "source_id"])
        return people.read()


def column_default(
    spark: SparkSession, sf_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Insert the log, applying defaults to omitted columns and preserving explicit nulls."""
    log = read_input(spark, sf_dir, "employee_log")
    with current_namespace(spark).scratch_table(LOG_WITH_DEFAULTS) as target:
        projected = log.select("log_id", "employee_id", "modified_date")
        target.insert(projected, load_time=load_time, repeatable=True)
        return target.read()
