"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowsmith.plans.defaults import CUTOVER
from rowsmith.plans.workload.runtime_stats import STATISTICS, RuntimeStats
from rowsmith.registry import discover_queries, load_reference_sql
from rowsmith.sources.inputs import read_input, stream_input
from rowsmith.sources.store import Store
from rowsmith.streaming.capture import EventCapture, RecentCalls
from rowsmith.streaming.logins import (
    CURRENT_ROWS,
    LOG_IDS,
    CurrentLoginRows,
    FeedValidation,
)
from rowsmith.streaming.trace import (
    HourlyQueryStats,
    RegressionAlerts,
    SessionActivityWindows,
)
from tests.helpers import (
    assert_same_result,
    collect_multiset,
    make_df,
    opened_paths,
    run_sql,
    stopped_before_publishing,
    collect_tuples,
)

QUERIES = discover_queries()
SQL_STATEMENTS = load_reference_sql()


class StreamingInputDirectory:
    """Input directory with static reference tables and two feeds that arrive in three batches."""

    PARTS = 3

    def __init__(self, source: str, folder: Path) -> None:
        self.source, self.folder = source, folder
        folder.mkdir()
        for name in ("employees", "employee_log"):
            pq.write_table(
                pq.read_table(f"{source}/{name}.parquet"), folder / f"{name}.parquet"
            )

    def deliver(self, batch_index: int) -> str:
        for name in ("trace_events", "login_feed"):
            table = pq.read_table(f"{self.source}/{name}.parquet")
            feed_dir = self.folder / f"{name}.parquet"
            feed_dir.mkdir(exist_ok=True)
            file = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
            pq.write_table(table[batch_index :: self.PARTS], file)
        return str(self.folder)


@pytest.fixture
def inbox(awkward_dir, tmp_path):
    return StreamingInputDirectory(awkward_dir, tmp_path / "in box")


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if name.startswith("stream_")]
)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, inbox, tmp_path, name
):
    store_path = str(tmp_path / "store")
    if name == "stream_regression_alerts":
        trace_df = read_input(spark, inbox.source, "trace_events")
        RegressionAlerts(Store(spark, store_path), CUTOVER).store_baselines(trace_df)
    for batch_index in range(StreamingInputDirectory.PARTS):
        result_df = QUERIES[name](spark, inbox.deliver(batch_index), store=store_path)
    assert_same_result(result_df, run_sql(inbox.source, SQL_STATEMENTS[name]))


def test_stream_input_rejects_glob_characters_to_avoid_duplicate_reads(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern characters"):
        stream_input(spark, str(tmp_path / "in [box]"), "trace_events")


def test_stream_input_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_input(spark, str(tmp_path), "trace_events")


def test_file_with_old_modification_time_is_ingested(spark, inbox, tmp_path):
    run_capture = partial(
        QUERIES["stream_event_capture"], spark, store=str(tmp_path / "store")
    )
    inbox.deliver(0)
    run_capture(inbox.deliver(1))
    folder = inbox.deliver(2)
    os.utime(f"{folder}/trace_events.parquet/2.parquet", (1e9, 1e9))
    assert_same_result(
        run_capture(folder),
        run_sql(inbox.source, SQL_STATEMENTS["stream_event_capture"]),
    )


def test_failed_or_replayed_batch_is_counted_exactly_once(spark, inbox):
    def read_stream():
        return stream_input(spark, str(inbox.folder), "trace_events", batch_bytes=1)

    job = HourlyQueryStats(Store(spark))
    inbox.deliver(0)
    with stopped_before_publishing(StreamingQueryException):
        job.run(read_stream())
    for batch_index in (1, 0, 2):
        inbox.deliver(batch_index)
    expected = run_sql(inbox.source, SQL_STATEMENTS["stream_query_interval_stats"])
    assert_same_result(job.run(read_stream()), expected)
    job.backfill(read_input(spark, inbox.source, "trace_events"))
    assert job.store.current().number == StreamingInputDirectory.PARTS


def test_runtime_stats_deduplicate_overlapping_batches(spark, inbox, tmp_path):
    for batch_index in (0, 1, 1, 2):
        statistics = RuntimeStats(Store(spark, str(tmp_path / "store")))
        statistics.take_in(
            read_input(spark, inbox.deliver(batch_index), "trace_events")
        )
    assert_same_result(
        statistics.read(), run_sql(inbox.source, SQL_STATEMENTS["query_runtime_stats"])
    )
    assert (
        len(statistics.store.current().parts(STATISTICS))
        == StreamingInputDirectory.PARTS
    )
    merged_rows = collect_multiset(statistics.read())
    statistics.compact()
    assert collect_multiset(statistics.store.read(STATISTICS)) == merged_rows


def make_login_feed_updates(spark, log_ids, change_id_offset):
    rows = [
        (change_id_offset + log_id, log_id, 1, None, None, CUTOVER)
        for log_id in log_ids
    ]
    return make_df(spark, "login_feed", rows)


def test_small_batch_validation_skips_unrelated_files(spark, monkeypatch):
    monkeypatch.setattr("rowsmith.operators.slicing.MAX_TASK_ROWS", 100)
    log_df = spark.range(2_000).toDF("log_id")
    employees_df = spark.range(2).toDF("employee_id")
    with opened_paths() as read_paths:
        job = FeedValidation(Store(spark), log_df, employees_df)
        read_paths.clear()
        job.backfill(make_login_feed_updates(spark, [5, 1_010, 1_999, 7_000], 0))
    files = {part.path for part in job.store.current().parts(LOG_IDS)}
    assert (len(files), len(files & read_paths)) == (20, 3)
    assert collect_tuples(job.quarantine().select("log_id", "verdict")) == [
        (7_000, "unknown_log_row")
    ]


def test_sparse_updates_do_not_read_or_rewrite_base_files(spark):
    job = CurrentLoginRows(Store(spark))
    job.backfill(make_login_feed_updates(spark, range(500), 0))
    job.compact()
    base_parts = job.store.current().parts(CURRENT_ROWS)
    with opened_paths() as read_paths:
        job.backfill(make_login_feed_updates(spark, range(0, 500, 50), 1_000))
    assert job.store.current().parts(CURRENT_ROWS) == base_parts
    assert not read_paths & {part.path for part in base_parts}
    merged_rows = collect_multiset(job.read())
    job.compact()
    assert (
        collect_multiset(job.store.read(CURRENT_ROWS))
        == collect_multiset(job.read())
        == merged_rows
    )
    assert collect_multiset(job.read().select("versions")) == {(1,): 490, (2,): 10}


def test_recent_calls_buffer_stays_full_and_ignores_duplicates(spark, awkward_dir):
    job = RecentCalls(Store(spark), "appdb", size=5)
    trace_df = read_input(spark, awkward_dir, "trace_events")
    job.backfill(trace_df.where("year(ts) = 2024"))
    latest_calls = collect_multiset(job.read())
    for batch_df in (trace_df.where("year(ts) < 2024"), trace_df):
        job.backfill(batch_df)
        assert collect_multiset(job.read()) == latest_calls and len(latest_calls) == 5


def test_late_event_merges_session_windows_across_days(spark):
    def make_events(steps):
        rows = [(step, start + step * gap, "login", 51) for step in steps]
        return make_df(spark, "trace_events", rows)

    start = datetime(2024, 1, 1, 23, 30)
    gap = timedelta(minutes=30)
    job = SessionActivityWindows(Store(spark), gap)
    job.backfill(make_events([0, *range(2, 200)]))
    assert job.read().count() == 2
    job.backfill(make_events([1]))
    assert collect_tuples(job.read()) == [(51, start, start + 199 * gap, 200, 0)]


def test_evicting_old_ids_preserves_result_and_recent_ids(spark):
    def make_calls(event_ids):
        base_event = {
            "ts": CUTOVER,
            "event_name": "rpc_completed",
            "query_hash": "q",
            "duration_us": 2,
        }
        return make_df(
            spark,
            "trace_events",
            [base_event | {"event_id": event_id} for event_id in event_ids],
        )

    job = HourlyQueryStats(Store(spark))
    job.backfill(make_calls([1, 2]))
    job.backfill(make_calls([3, 4]))
    job.forget_before(4)
    job.backfill(make_calls([4, 5]))
    assert collect_tuples(job.read()) == [("q", CUTOVER, 5, 10, 2)]
    assert [job.store.read(table).count() for table in job.memory] == [3]


def test_regression_alerts_require_baselines(spark, awkward_dir):
    job = RegressionAlerts(Store(spark), CUTOVER)
    with pytest.raises(LookupError):
        job.backfill(read_input(spark, awkward_dir, "trace_events"))


def test_live_capture_can_be_stopped_resumed_and_replaced(spark, inbox, tmp_path):
    def start_capture():
        query = capture.start(
            stream_input(spark, str(inbox.folder), "trace_events"), "1 second"
        )
        query.processAllAvailable()
        return query

    def get_expected_result(database):
        statement = SQL_STATEMENTS["stream_event_capture"].replace(
            "'appdb'", f"'{database}'"
        )
        return run_sql(inbox.source, statement)

    capture = EventCapture(spark, str(tmp_path), "calls")
    with pytest.raises(LookupError):
        capture.read()
    capture.create("AppDB")
    assert capture.read().count() == 0
    inbox.deliver(0)
    first_query = start_capture()
    capture.stop()
    inbox.deliver(1)
    inbox.deliver(2)
    second_query = start_capture()
    assert not first_query.isActive
    assert_same_result(capture.read(), get_expected_result("appdb"))

    capture.create("appdb_test")
    assert not second_query.isActive
    start_capture().stop()
    assert_same_result(capture.read(), get_expected_result("appdb_test"))
