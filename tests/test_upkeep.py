"""Tests for table maintenance: declared layouts, compaction, teardown and safe file cleanup."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from rowsmith.operators.loading import ConstraintError
from rowsmith.plans.upkeep import queries
from rowsmith.registry import load_reference_sql
from rowsmith.sources.definitions import Field, TableDefinition
from rowsmith.sources.indexed import IndexedTable
from rowsmith.sources.inputs import read_input, stream_input
from rowsmith.sources.layouts import Unsorted
from rowsmith.sources.store import Store, StoredTable
from rowsmith.streaming.capture import EventCapture
from tests.helpers import (
    collect_multiset,
    run_sql,
    stopped_before_publishing,
    collect_tuples,
)

VISITS_TABLE = TableDefinition(
    "visits",
    (Field("id", "bigint"), Field("day", "date"), Field("note", "string")),
    clustered_by="id",
    covering={"day": ("id",)},
)
LEDGER_TABLE = StoredTable("ledger", "id bigint", Unsorted("id"))


def visits(spark, start, end):
    day_expr = "if(id % 10 = 0, NULL, date_from_unix_date(id % 100)) AS day"
    return spark.range(start, end).selectExpr("id", day_expr)


def simulate_new_process(monkeypatch):
    monkeypatch.setattr("rowsmith.sources.folders._own_paths", set())


def test_lookups_skip_files_and_stay_correct_after_inserts_failures_and_index_changes(
    spark,
):
    def lookup_january_third():
        return table.lookup("day", date(1970, 1, 2), date(1970, 1, 3))

    table = IndexedTable(Store(spark), VISITS_TABLE)
    table.insert(visits(spark, 0, 200))
    with stopped_before_publishing():
        table.insert(visits(spark, 900, 999))
    table.insert(visits(spark, 200, 400))
    expected = {(date(1970, 1, 3), key): 1 for key in (2, 102, 202, 302)}
    assert (
        collect_multiset(lookup_january_third()) == expected
        and len(lookup_january_third().inputFiles()) == 2
    )
    id_lookup_df = table.lookup("id", 9, 10)
    files = set(table.read().inputFiles())
    assert collect_tuples(id_lookup_df) == [(10, None, None)] and (
        len(id_lookup_df.inputFiles()),
        len(files),
    ) == (1, 8)
    for operation, expected_file_count in (
        (table.drop_copy, 8),
        (table.rebuild_copy, 1),
    ):
        operation("day")
        assert collect_multiset(lookup_january_third()) == expected
        assert len(lookup_january_third().inputFiles()) == expected_file_count
    assert set(table.read().inputFiles()) == files
    with pytest.raises(TypeError):
        table.lookup("day", "1970-01-02", "1970-01-03")


def test_indexed_table_enforces_constraints(spark):
    table = IndexedTable(
        Store(spark), replace(VISITS_TABLE, primary_key=("id",), covering={})
    )
    table.insert(visits(spark, 0, 3))
    with pytest.raises(ConstraintError):
        table.insert(visits(spark, 2, 5))
    assert table.read().count() == 3


def test_compaction_recovers_from_failure_and_is_idempotent(spark):
    table = IndexedTable(Store(spark), replace(VISITS_TABLE, covering={}))
    for parity in (0, 1):
        table.insert(visits(spark, 0, 250).where(f"id % 2 = {parity}"))
    with stopped_before_publishing():
        table.compact(100)
    table.compact(100)
    compacted_version = table.store.current().number
    table.compact(100)
    assert table.store.current().number == compacted_version == 3
    assert collect_multiset(table.read().drop("note")) == collect_multiset(
        visits(spark, 0, 250)
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_log_compaction_produces_few_ordered_files(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = queries.login_log_compaction(spark, input_dir, rows_per_file=50)
    logins_df = read_input(spark, input_dir, "employee_log")
    assert collect_multiset(
        result_df.drop("file_no", "stored_files")
    ) == collect_multiset(logins_df)
    files = collect_multiset(
        result_df.selectExpr("file_no", "stored_files", "input_file_name()")
    )
    assert sorted(file[:2] for file in files) == [
        (n + 1, len(files)) for n in range(len(files))
    ]
    assert (
        max(files.values(), default=0) <= 50
        and len(files) <= 1 + logins_df.count() / 25
    )


def test_cleanup_preserves_recent_adopted_and_unmanaged_files(spark, tmp_path):
    for name in ("adopted", "ledger-foreign"):
        spark.range(0, 4, 1, 1).write.parquet(str(tmp_path / name))
    with Store(spark, str(tmp_path)).change() as txn:
        txn.adopt(LEDGER_TABLE, str(tmp_path / "adopted"))
    for row_count in (1, 2, 3):
        with Store(spark, str(tmp_path)).change() as txn:
            txn.replace(LEDGER_TABLE, spark.range(row_count), tasks=1)
    for retention, expected_file_count in ((timedelta(hours=1), 5), (timedelta(0), 3)):
        assert Store(spark, str(tmp_path), retention).clean_up() == []
        assert len(list(tmp_path.rglob("*.parquet"))) == expected_file_count
    assert Store(spark, str(tmp_path)).read(LEDGER_TABLE).count() == 3


def test_new_process_lists_replaced_files_without_deleting_them(
    spark, tmp_path, monkeypatch
):
    for row_count in (1, 2):
        with Store(spark, str(tmp_path)).change() as txn:
            txn.replace(LEDGER_TABLE, spark.range(row_count), tasks=1)
    simulate_new_process(monkeypatch)
    [unreferenced_path] = Store(spark, str(tmp_path), timedelta(0)).clean_up()
    assert spark.read.parquet(unreferenced_path).count() == 1


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_dimensions_can_only_be_dropped_after_fact_table(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    outcomes = [
        "refused",
        "refused",
        "dropped",
        "absent",
        "dropped",
        "dropped",
        "absent",
    ]
    drop_steps = {"star_sales": 3, "star_products": 5, "star_customers": 6}
    counts = {name: read_input(spark, input_dir, name).count() for name in drop_steps}
    report = collect_tuples(queries.star_schema_teardown(spark, input_dir))
    assert sorted(row[:4] for row in report) == sorted(
        (step, name, outcome, counts[name] if step < drop_steps[name] else None)
        for step, outcome in enumerate(outcomes, 1)
        for name in drop_steps
    )
    assert all((size == 0) == (row_count is None) for *_, row_count, size in report)
    assert all(Path(input_dir, f"{name}.parquet").exists() for name in drop_steps)


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_dropping_one_capture_leaves_the_other_running(spark, request, tables):
    def get_expected_stats(database):
        calls_sql = load_reference_sql()["stream_event_capture"].replace(
            "'appdb'", f"'{database}'"
        )
        return collect_tuples(
            run_sql(input_dir, f"SELECT count(*), max(ts) FROM ({calls_sql})")
        )[0]

    input_dir = request.getfixturevalue(tables)
    absent = ("absent", 0, None)
    report = sorted(collect_tuples(queries.stream_capture_teardown(spark, input_dir)))
    running, stopped = (
        (state, *get_expected_stats("appdb")) for state in ("running", "stopped")
    )
    expected = [running, absent, absent, ("stopped", 0, None), running, stopped, absent]
    assert [row[2:] for row in report[::2]] == expected
    other_stats = get_expected_stats("tallybook")
    expected = [*[("running", *other_stats)] * 5, ("stopped", *other_stats), absent]
    assert [row[2:] for row in report[1::2]] == expected and not spark.streams.active


def test_new_process_drops_capture_and_logs_retained_files(
    spark, small_dir, tmp_path, monkeypatch, caplog
):
    capture = EventCapture(spark, str(tmp_path), "calls")
    capture.create("appdb")
    capture.start(
        stream_input(spark, small_dir, "trace_events"), None
    ).awaitTermination()
    simulate_new_process(monkeypatch)
    capture.drop()
    assert capture.state() == "absent" and capture.stored_events().count() > 0
    assert "calls/events-" in caplog.text
