"""Human-readable listings of index recommendations."""

from __future__ import annotations

from operator import index

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import bracket_quote, replace_text

# A recommended column is either a key column used for seeks or a non-key included column.
KEY_USAGES = ("EQUALITY", "INEQUALITY")
INCLUDE_USAGE = "INCLUDE"


def filter_entries_by_usage(*usages: str) -> Column:
    """Return the entries of `advised_columns` that match any of `usages`, preserving order."""
    return F.filter(
        "advised_columns", lambda entry: entry["column_usage"].isin(*usages)
    )


def advised_columns(
    advice: DataFrame, groups: DataFrame, database_id: int
) -> DataFrame:
    """List a database's recommendations with one row per column and index group.

    Rows are ordered by group handle, index handle and column id.
    """
    return (
        advice.where(F.col("database_id") == index(database_id))
        .join(groups, "index_handle")
        .select(
            "index_group_handle",
            "index_handle",
            "table_name",
            F.inline("advised_columns"),
        )
        .orderBy("index_group_handle", "index_handle", F.asc_nulls_first("column_id"))
        .select("table_name", "column_name", "column_usage")
    )


def build_quoted_names(advice: DataFrame) -> DataFrame:
    """Build the bracket-quoted table, index and key column names for a CREATE INDEX script."""
    table = F.col("table_name")
    index_name = replace_text(F.concat_ws("_", F.lit("IX"), table, "keys"), "-", "_")
    return (
        advice.withColumn(
            "keys", F.array_compact(filter_entries_by_usage(*KEY_USAGES)["column_name"])
        )
        .where(table.isNotNull() & (F.size("keys") > 0))
        .select(
            "index_handle",
            bracket_quote(table).alias("quoted_table"),
            bracket_quote(index_name).alias("quoted_index"),
            F.array_join(F.transform("keys", bracket_quote), ",").alias("quoted_keys"),
        )
    )
