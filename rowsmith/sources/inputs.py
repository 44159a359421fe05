"""Input table schemas and readers. Each table is stored at `<folder>/<name>.parquet`."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsmith.sources.folders import (
    exists,
    restore_column_order,
    is_folder,
    literal_path,
)

SCHEMAS = {
    "employees": (
        "employee_id bigint, user_name string, permission_level int, "
        "created_date timestamp_ntz, modified_date timestamp_ntz"
    ),
    "employee_log": (
        "log_id bigint, employee_id bigint, last_login timestamp_ntz, notes string, "
        "created_date timestamp_ntz, modified_date timestamp_ntz"
    ),
    "login_feed": (
        "change_id bigint, log_id bigint, employee_id bigint, last_login timestamp_ntz, "
        "notes string, changed_at timestamp_ntz"
    ),
    "warehouse_products": (
        "product_id bigint, product_name string, product_category string, price decimal(18,2)"
    ),
    "star_products": "product_id bigint, product_name string, category string, price decimal(18,2)",
    "star_customers": "customer_id bigint, first_name string, last_name string, region string",
    "star_sales": (
        "sale_id bigint, product_id bigint, customer_id bigint, sale_date date, quantity int, "
        "total_amount decimal(18,2)"
    ),
    "sale_landing": (
        "line_id bigint, batch_id bigint, product_id bigint, customer_id bigint, "
        "sold_at timestamp_ntz, quantity bigint, total_amount decimal(24,4)"
    ),
    "trace_events": (
        "event_id bigint, ts timestamp_ntz, event_name string, session_id bigint, "
        "parent_event_id bigint, database_id bigint, database_name string, "
        "client_app_name string, is_system boolean, connection_reset_option string, "
        "query_hash string, plan_hash string, parameter_text string, duration_us bigint, "
        "logical_reads bigint, row_count bigint"
    ),
    "query_catalog": (
        "query_hash string, statement_kind string, table_name string, query_text string"
    ),
    "index_advice": (
        "index_handle bigint, database_id bigint, table_name string, "
        "advised_columns array<struct<column_id:int, column_name:string, column_usage:string>>"
    ),
    "index_groups": "index_group_handle bigint, index_handle bigint, user_seeks bigint",
}

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch.
BATCH_BYTES = 256 << 30
# By default, Spark ignores files with a timestamp more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def input_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(input_path(folder, name))
    )
    return restore_column_order(df, SCHEMAS[name])


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, folder, name) for name in names]


def stream_input(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive."""
    stream_df = stream_parquet(
        spark, input_path(folder, name), SCHEMAS[name], batch_bytes
    )
    return restore_column_order(stream_df, SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or a directory that may be partitioned and gain new files."""
    # If the path contains glob characters, Spark reads each file in a batch multiple times.
    if literal_path(path) != path:
        raise ValueError(f"cannot stream from a folder with pattern characters: {path}")
    if not exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    if not is_folder(spark, path):
        # The file source rejects a single-file path but accepts a glob that matches one file.
        parent, file_name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{file_name}}}")
    return reader.schema(schema).parquet(path)
