"""Test sort order, nondeterministic output and greedy selection, which row set comparisons miss."""

from collections import Counter, defaultdict
from datetime import datetime

from rowsmith.plans.advice.listing import advised_columns
from rowsmith.plans.advice.queries import greedy_index_selection
from rowsmith.plans.logins import queries as logins
from rowsmith.plans.logins.reports import rebase_logins
from rowsmith.plans.warehouse import queries as warehouse
from rowsmith.registry import load_reference_sql
from rowsmith.sources.inputs import read_input, read_inputs
from tests.helpers import collect_multiset, make_df, run_sql, collect_tuples


def test_login_report_matches_reference_sort_order(spark, any_dir):
    expected = collect_tuples(run_sql(any_dir, load_reference_sql()["login_report"]))
    actual = collect_tuples(logins.login_report(spark, any_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]


def test_index_advice_is_sorted_by_group_handle_and_column(spark):
    def make_column_entries(*column_ids):
        return [{"column_id": key, "column_name": f"c{key}"} for key in column_ids]

    rows = [
        (1, 7, "a", make_column_entries(2, None, 1)),
        (2, 7, "b", make_column_entries(1)),
        (3, 8, "c", make_column_entries(1)),
    ]
    groups_df = make_df(spark, "index_groups", [(20, 2), (20, 1), (10, 2), (10, 3)])
    report_df = advised_columns(
        make_df(spark, "index_advice", rows), groups_df, database_id=7
    )
    assert [
        f"{row[0]}.{row[1]}" for row in collect_tuples(report_df)
    ] == "b.c1 a.cNone a.c1 a.c2 b.c1".split()


def test_range_lookup_with_limit_returns_lowest_ids(spark, awkward_dir):
    result_df = logins.employee_range_lookup(
        spark, awkward_dir, above=-70, up_to=2**40, limit=3
    )
    assert [row[0] for row in collect_tuples(result_df)] == [-1, 0, 1]


def test_table_preview_returns_subset_of_rows(spark, any_dir):
    products = collect_multiset(read_input(spark, any_dir, "warehouse_products"))
    preview = collect_multiset(warehouse.table_preview(spark, any_dir))
    assert preview <= products and preview.total() == min(100, products.total())


def test_unordered_row_numbers_are_consecutive_and_preserve_rows(spark, any_dir):
    rows = collect_tuples(warehouse.row_number_unordered(spark, any_dir))
    assert sorted(row[0] for row in rows) == list(range(1, len(rows) + 1))
    assert Counter(row[1:] for row in rows) == collect_multiset(
        read_input(spark, any_dir, "warehouse_products")
    )


def test_checksums_match_if_and_only_if_content_matches(spark, awkward_dir):
    checksums = dict(collect_tuples(logins.row_checksum(spark, awkward_dir)))
    log_rows = collect_tuples(read_input(spark, awkward_dir, "employee_log"))
    pairs = {(row[1:4], checksums[row[0]]) for row in log_rows}
    assert (
        len(pairs)
        == len({row[1:4] for row in log_rows})
        == len(set(checksums.values()))
        < len(log_rows)
    )
    assert min(checksums.values()) < -(2**30) and max(checksums.values()) > 2**30


def test_rebase_logins_defaults_to_current_date(spark):
    log_df = make_df(
        spark, "employee_log", [(1, 1, datetime(2001, 2, 3, 4, 5), None, datetime.min)]
    )
    start_date = datetime.now().date()
    assert (
        start_date
        <= rebase_logins(log_df).first().shifted_login.date()
        <= datetime.now().date()
    )


def test_greedy_index_selection_matches_reference_implementation(spark, any_dir):
    advice_df, groups_df = read_inputs(spark, any_dir, "index_advice", "index_groups")
    seeks = Counter()
    candidates_by_table = defaultdict(dict)
    expected = []
    for row in groups_df.collect():
        seeks[row.index_handle] += max(row.user_seeks or 0, 0)
    for row in advice_df.collect():
        columns = {entry.column_id for entry in row.advised_columns or [] if entry} - {
            None
        }
        if columns and row.table_name is not None:
            candidates_by_table[row.database_id, row.table_name][
                row.index_handle
            ] = columns
    for table, candidates in candidates_by_table.items():
        uncovered = dict(candidates)
        for rank in range(1, 6):
            gains = {
                handle: sum(
                    seeks[other]
                    for other, required_cols in uncovered.items()
                    if required_cols <= columns
                )
                for handle, columns in sorted(candidates.items())
            }
            best_handle = max(gains, key=gains.get)
            if gains[best_handle]:
                expected.append((*table, rank, best_handle, gains[best_handle]))
            uncovered = {
                key: required_cols
                for key, required_cols in uncovered.items()
                if required_cols - candidates[best_handle]
            }
    assert collect_multiset(greedy_index_selection(spark, any_dir)) == Counter(expected)
