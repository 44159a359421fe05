"""Check that jobs that register or stream input files preserve Hive-style partition columns."""

from pathlib import Path
from shutil import copy

import pytest

from rowsmith.plans.logins.stored_log import BASE
from rowsmith.plans.sales.landing import FACTS
from rowsmith.registry import discover_queries, load_reference_sql
from rowsmith.sources.inputs import SCHEMAS, input_path, read_input
from rowsmith.sources.store import Store
from tests.helpers import assert_same_result, collect_multiset, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = load_reference_sql()
PARTITION_COLUMNS = {
    "employee_log": "employee_id",
    "login_feed": "employee_id",
    "star_products": "price",
    "star_sales": "quantity",
    "trace_events": "database_id",
}
STREAMING_QUERY_NAMES = [name for name in SQL_STATEMENTS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("by column"))
    for name in SCHEMAS:
        if name in PARTITION_COLUMNS:
            df = read_input(spark, awkward_dir, name)
            df.write.partitionBy(PARTITION_COLUMNS[name]).parquet(
                input_path(output_dir, name)
            )
        else:
            copy(Path(input_path(awkward_dir, name)), output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "login_log_merge",
        "product_dimension_upsert",
        "product_union_all",
        *STREAMING_QUERY_NAMES,
    ],
)
def test_results_match_for_partitioned_and_unpartitioned_inputs(
    spark, awkward_dir, partitioned_dir, name
):
    result_df = QUERIES[name](spark, partitioned_dir)
    assert_same_result(result_df, run_sql(awkward_dir, SQL_STATEMENTS[name]))


@pytest.mark.parametrize(
    "name, table, source",
    [
        ("login_log_checked_append", BASE, "employee_log"),
        ("sales_batch_load", FACTS, "star_sales"),
    ],
)
def test_append_preserves_partition_columns_of_existing_rows(
    spark, awkward_dir, partitioned_dir, name, table, source
):
    store = Store(spark)
    existing_df = read_input(spark, awkward_dir, source)
    appended_df = QUERIES[name](spark, partitioned_dir, store=store.path)
    assert_same_result(appended_df, run_sql(awkward_dir, SQL_STATEMENTS[name]))
    stored_df = store.read(table).select(existing_df.columns)
    assert collect_multiset(stored_df) == collect_multiset(
        existing_df
    ) + collect_multiset(appended_df.select(existing_df.columns))
