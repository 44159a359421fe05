"""Named streaming queries over a directory of input tables.

Each query processes the available files and returns its result. If `trigger_interval` is set,
e.g. "1 minute", it runs continuously instead. If `store` is set, it resumes from that directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans.defaults import CUTOVER, DATABASE_NAME
from rowsmith.sources.inputs import read_input, read_inputs, stream_input
from rowsmith.sources.scratch import scratch_folder
from rowsmith.sources.store import Store
from rowsmith.streaming import capture, logins, trace


def stream_event_capture(
    spark: SparkSession,
    sf_dir: str,
    database: str = DATABASE_NAME,
    store: str | None = None,
    trigger_interval: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Capture one database's completed user calls from the event stream into a table.

    If `replace` is set, any existing capture of that database in `store` is dropped and recreated.
    """
    session = capture.EventCapture(
        spark, store or scratch_folder(spark, "captures"), database
    )
    if replace or not session.exists():
        session.create(database)
    session.start(
        stream_input(spark, sf_dir, "trace_events"), trigger_interval
    ).awaitTermination()
    return session.read()


def stream_recent_events(
    spark: SparkSession,
    sf_dir: str,
    database: str = DATABASE_NAME,
    size: int = 100,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Retain the latest `size` user calls from the event stream, like a ring buffer."""
    job = capture.RecentCalls(Store(spark, store), database, size)
    return job.run(stream_input(spark, sf_dir, "trace_events"), trigger_interval)


def stream_query_interval_stats(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain hourly runtime statistics per query from the event stream."""
    job = trace.HourlyQueryStats(Store(spark, store))
    return job.run(stream_input(spark, sf_dir, "trace_events"), trigger_interval)


def stream_session_activity(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Sessionize each connection's events into activity windows, since pooled ids are reused."""
    job = trace.SessionActivityWindows(Store(spark, store))
    return job.run(stream_input(spark, sf_dir, "trace_events"), trigger_interval)


def stream_regression_alerts(
    spark: SparkSession,
    sf_dir: str,
    cutover: datetime = CUTOVER,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each call that is much slower than its query's pre-cutover baseline."""
    job = trace.RegressionAlerts(Store(spark, store), cutover)
    if job.store.is_new():
        job.store_baselines(read_input(spark, sf_dir, "trace_events"))
    return job.run(stream_input(spark, sf_dir, "trace_events"), trigger_interval)


def stream_causal_pairs(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Join each event in the stream to its parent event."""
    job = trace.CausalPairs(Store(spark, store))
    return job.run(stream_input(spark, sf_dir, "trace_events"), trigger_interval)


def stream_login_validation(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Route each login feed change to the accepted or quarantine table and return its verdict."""
    employee_log, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    job = logins.FeedValidation(Store(spark, store), employee_log, employees)
    job.run(stream_input(spark, sf_dir, "login_feed"), trigger_interval)
    return job.verdicts().select("change_id", "log_id", "employee_id", "verdict")


def stream_login_updates(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain each updated log row's latest version despite duplicate or out-of-order changes."""
    job = logins.CurrentLoginRows(Store(spark, store))
    return job.run(stream_input(spark, sf_dir, "login_feed"), trigger_interval)


def stream_logins_by_level(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Compute the login rate per permission level over a one-hour sliding window."""
    job = logins.LoginRates(Store(spark, store), read_input(spark, sf_dir, "employees"))
    return job.run(stream_input(spark, sf_dir, "login_feed"), trigger_interval)
