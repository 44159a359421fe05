"""Test the login log's storage layouts, quarantine, idempotency and failure recovery."""

from collections import Counter
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from rowsmith.plans.logins import queries
from rowsmith.plans.logins.stored_log import (
    BASE,
    BY_EMPLOYEE,
    CopyMismatchError,
    LoginLog,
)
from rowsmith.registry import load_reference_sql
from rowsmith.sources.inputs import read_input, read_inputs
from rowsmith.sources.store import Store
from tests.helpers import (
    assert_same_result,
    collect_multiset,
    make_df,
    run_sql,
    stopped_before_publishing,
    collect_tuples,
)

COVERING_INDEX = BY_EMPLOYEE.rows


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def assert_sorted_by_key(log, table):
    keys = []
    for file in log.store.current().parts(table):
        arrow_table = pq.ParquetFile(file.path.removeprefix("file:")).read(
            [table.layout.key]
        )
        keys += arrow_table[0].to_pylist()
    assert keys == sorted(keys)


@pytest.fixture
def tuned_log(spark, awkward_dir):
    log = LoginLog(Store(spark))
    log.load(read_input(spark, awkward_dir, "employee_log"))
    log.create_covering_copy()
    return log


def test_lookups_and_range_scans_prune_files(tuned_log):
    assert_sorted_by_key(tuned_log, BASE)
    assert_sorted_by_key(tuned_log, COVERING_INDEX)
    assert len(tuned_log.read().inputFiles()) == 4
    assert len(tuned_log.key_range(10, 12).inputFiles()) == 1
    index_df = tuned_log.lookup(-70)
    base_df = tuned_log.lookup(-70, force_base=True)
    assert (len(index_df.inputFiles()), len(base_df.inputFiles())) == (1, 4)
    tuned_log.drop_covering_copy()
    assert (
        collect_multiset(tuned_log.lookup(-70))
        == collect_multiset(index_df)
        == collect_multiset(base_df)
        != {}
    )


def test_batch_lookup_matches_individual_lookups(spark, tuned_log):
    keys_df = make_df(spark, "employee_id bigint", [(-70,), (-1,), (-1,), (None,)])
    expected = [
        (key, *row)
        for key in (-70, -1)
        for row in collect_tuples(tuned_log.lookup(key))
    ]
    index_df = tuned_log.lookup_many(keys_df)
    tuned_log.drop_covering_copy()
    assert (
        collect_multiset(index_df)
        == collect_multiset(tuned_log.lookup_many(keys_df))
        == Counter(expected)
    )
    assert len(index_df.inputFiles()) == 1


def test_skewed_employee_key_spans_multiple_files(tuned_log):
    assert len(tuned_log.lookup(50).inputFiles()) > 1


def test_rejects_non_integer_keys(tuned_log):
    for call in (
        lambda: tuned_log.lookup("50 OR 1=1"),
        lambda: tuned_log.key_range(0.5, 9),
    ):
        with pytest.raises(TypeError):
            call()


def test_merge_is_atomic_and_retry_preserves_sort_order(spark, awkward_dir, tuned_log):
    feed_df, employees_df = read_inputs(spark, awkward_dir, "login_feed", "employees")
    initial_tables = tuned_log.store.current().tables
    with stopped_before_publishing():
        tuned_log.merge(feed_df, employees_df)
    assert tuned_log.store.current().tables == initial_tables

    tuned_log.merge(feed_df, employees_df, datetime(2024, 2, 1))
    assert_same_result(
        tuned_log.read(), run_sql(awkward_dir, load_reference_sql()["login_log_merge"])
    )
    assert_sorted_by_key(tuned_log, BASE)
    assert_sorted_by_key(tuned_log, COVERING_INDEX)
    tuned_log.verify()
    rejected_sql = f"FROM ({load_reference_sql()['stream_login_validation']}) WHERE verdict <> 'accepted'"
    quarantined_df = tuned_log.quarantine().select(
        "change_id", "log_id", "employee_id", "verdict"
    )
    assert_same_result(quarantined_df, run_sql(awkward_dir, rejected_sql))

    merged_tables = tuned_log.store.current().tables
    tuned_log.merge(feed_df, employees_df)
    assert tuned_log.store.current().tables == merged_tables


def test_merge_rewrites_only_affected_files_and_ignores_stale_updates(spark, tuned_log):
    initial_version = tuned_log.store.current()
    tuned_log.merge(
        make_df(spark, "login_feed", [(1, 100, -70, None, "new", day(9))]), None
    )
    assert (
        len(
            set(initial_version.parts(BASE))
            - set(tuned_log.store.current().parts(BASE))
        )
        == 1
    )
    assert set(initial_version.parts(COVERING_INDEX)) & set(
        tuned_log.store.current().parts(COVERING_INDEX)
    )
    tuned_log.merge(
        make_df(spark, "login_feed", [(2, 100, 1, None, "old", day(8))]), None
    )
    row = tuned_log.key_range(99, 100).first()
    assert (row.employee_id, row.notes, row.modified_date) == (-70, "new", day(9))
    tuned_log.verify()


def test_append_updates_covering_index(spark, awkward_dir, tuned_log):
    feed_df = make_df(spark, "login_feed", [(1, None, -70, day(9), "appended", day(9))])
    tuned_log.append(feed_df, read_input(spark, awkward_dir, "employees"))
    assert (day(9), "appended") in collect_tuples(tuned_log.lookup(-70))
    assert_sorted_by_key(tuned_log, COVERING_INDEX)
    tuned_log.verify()


def test_verify_detects_corrupt_covering_index(tuned_log):
    with tuned_log.store.change() as txn:
        txn.replace(COVERING_INDEX, txn.read(COVERING_INDEX).replace("ann", "Ann"))
    for employee_id in (None, 50):
        with pytest.raises(CopyMismatchError):
            tuned_log.verify(employee_id)


def test_reload_rebuilds_covering_index(spark, tuned_log):
    tuned_log.load(make_df(spark, "employee_log", [(1, 50, day(1), "only", day(1))]))
    assert collect_tuples(tuned_log.covering_copy()) == [(50, day(1), "only")]


def test_full_feed_merge_preserves_covering_index_files_until_rebuild(
    spark, awkward_dir, tuned_log
):
    index_files = tuned_log.store.current().parts(COVERING_INDEX)
    tuned_log.merge(read_input(spark, awkward_dir, "login_feed"), None)
    assert tuned_log.store.current().parts(COVERING_INDEX) == index_files
    assert_sorted_by_key(tuned_log, BY_EMPLOYEE.added)
    tuned_log.verify(50)
    merged_rows = collect_multiset(tuned_log.covering_copy())
    tuned_log.create_covering_copy()
    assert (
        collect_multiset(tuned_log.store.read(COVERING_INDEX))
        == collect_multiset(tuned_log.covering_copy())
        == merged_rows
    )


def test_snapshot_lookup_is_isolated_from_later_writes(spark, tuned_log):
    snapshot = tuned_log.store.current()
    original_rows = collect_multiset(tuned_log.lookup(50))
    tuned_log.load(make_df(spark, "employee_log", []))
    assert (
        collect_multiset(tuned_log.lookup(50, version=snapshot))
        == original_rows
        != collect_multiset(tuned_log.lookup(50))
    )


def test_covering_index_scans_less_data_than_base_table(spark, large_dir):
    # Use large files so that read-ahead does not outweigh the savings from column pruning.
    metrics = queries.layout_scan_savings(spark, large_dir).collect()
    assert [row[1:3] for row in metrics] == list(
        product((10_000, 1), ("base", "covering"))
    )
    base_batch_scan, _, base_scan, index_scan = metrics
    assert base_batch_scan.rows_read > 300_000 and base_scan.rows_read > 250_000
    assert index_scan.files_read == 1 and 0 < index_scan.rows_read <= 4_000
    assert 0 < index_scan.bytes_read < base_scan.bytes_read / 4
    assert base_scan.bytes_read < 0.8 * base_scan.stored_bytes
    assert base_batch_scan.bytes_read > 0.3 * base_scan.stored_bytes
    assert (
        0 < index_scan.stored_bytes < base_scan.stored_bytes
        and index_scan.write_seconds > 0
    )


def test_empty_log_stores_no_files_and_scans_no_rows(spark, empty_dir):
    metrics_df = queries.layout_scan_savings(spark, empty_dir)
    assert (
        collect_tuples(metrics_df.select("stored_files", "rows_read")) == [(0, 0)] * 4
    )


def test_checked_append_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows, rerun_rows = (
        collect_multiset(
            queries.login_log_checked_append(spark, awkward_dir, store=str(tmp_path))
        )
        for _ in "12"
    )
    log = LoginLog(Store(spark, str(tmp_path)))
    assert first_run_rows and not rerun_rows
    assert collect_multiset(log.read()) == first_run_rows + collect_multiset(
        read_input(spark, awkward_dir, "employee_log")
    )
    assert set(collect_multiset(log.quarantine()).values()) == {1}
