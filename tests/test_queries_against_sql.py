"""Compare each query's result with its reference SQL, where one exists.

Queries run concurrently to speed up the suite and verify that runs do not interfere.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowsmith.registry import discover_queries, load_reference_sql
from tests.helpers import (
    assert_same_result,
    assert_scalable_plan,
    checked_writes,
    run_sql,
)

QUERIES = discover_queries()
SQL_STATEMENTS = load_reference_sql()


def compare(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert_same_result(result_df, run_sql(folder, SQL_STATEMENTS[name]))
    assert_scalable_plan(result_df, name)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit the comparisons selected for this test run and yield their futures."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with checked_writes():
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, spark, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()
