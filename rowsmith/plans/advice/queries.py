"""Index recommendation jobs, exposed as named queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans.advice import listing, selection
from rowsmith.plans.defaults import DATABASE_ID
from rowsmith.sources.inputs import read_input, read_inputs


def index_advice_report(
    spark: SparkSession, sf_dir: str, database_id: int = DATABASE_ID
) -> DataFrame:
    """List the columns of each recommended index, and their usage, for one database."""
    advice, groups = read_inputs(spark, sf_dir, "index_advice", "index_groups")
    return listing.advised_columns(advice, groups, database_id)


def advice_index_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return safely quoted table, index and key column names for creating recommended indexes."""
    return listing.build_quoted_names(read_input(spark, sf_dir, "index_advice"))


def redundant_index_advice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag recommendations that are already covered by a wider one with the same keys."""
    return selection.find_widest_covering_index(
        read_input(spark, sf_dir, "index_advice")
    )


def greedy_index_selection(
    spark: SparkSession, sf_dir: str, max_per_table: int = 5
) -> DataFrame:
    """Greedily select the recommended indexes that together cover the most seeks on each table."""
    advice, groups = read_inputs(spark, sf_dir, "index_advice", "index_groups")
    return selection.select_indexes_greedily(advice, groups, max_per_table)
