"""Measure a query's actual scan cost by running it with a dedicated Spark event log."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from time import perf_counter
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.folders import literal_path, new_folder
from rowsmith.sources.scratch import scratch_root

_RUN_PROPERTY = "rowsmith_metered_run"
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
_EVENT_SCHEMA = (
    f"`Stage IDs` array<int>, Properties struct<{_RUN_PROPERTY}: string>, `Stage ID` int, "
    "`Task Metrics` struct<`Input Metrics`: struct<`Records Read`: bigint, `Bytes Read`: bigint>>"
)


class ScanCost(NamedTuple):
    """A query's input metrics after file, page and column pruning, including read-ahead."""

    files_read: int
    rows_read: int
    bytes_read: int
    seconds: float


def measure_scan(spark: SparkSession, build_query: Callable[[], DataFrame]) -> ScanCost:
    """Run a query into a no-op sink and return its scan cost, excluding other threads' jobs."""
    folder = new_folder(spark, scratch_root(spark), "events", create=True)
    run_id = uuid4().hex
    with _event_log(spark, folder, run_id), _disable_vectored_reads(spark):
        start_time = perf_counter()
        df = build_query()
        df.write.format("noop").mode("append").save()
        elapsed_seconds = perf_counter() - start_time
    events_df = spark.read.schema(_EVENT_SCHEMA).json(literal_path(folder))
    jobs_df = events_df.where(F.col("Properties")[_RUN_PROPERTY] == run_id)
    tasks_df = events_df.join(
        jobs_df.select(F.explode("Stage IDs").alias("Stage ID")), "Stage ID", "semi"
    )
    rows_read, bytes_read = (
        tasks_df.select("`Task Metrics`.`Input Metrics`.*").groupBy().sum().first()
    )
    return ScanCost(
        len(df.inputFiles()), rows_read or 0, bytes_read or 0, elapsed_seconds
    )


@contextmanager
def _event_log(spark: SparkSession, folder: str, run: str) -> Iterator[None]:
    """Log Spark events to `folder` within the block, tagging this thread's jobs with `run`."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.org.apache.hadoop.fs.Path(folder).toUri()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        run, sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    sc.setLocalProperty(_RUN_PROPERTY, run)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.setLocalProperty(_RUN_PROPERTY, None)
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def _disable_vectored_reads(spark: SparkSession) -> Iterator[None]:
    """Disable vectored reads, which run on other threads and are missed by task byte metrics."""
    previous = spark.conf.get(_VECTORED_READS, None)
    spark.conf.set(_VECTORED_READS, "false")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_VECTORED_READS)
        else:
            spark.conf.set(_VECTORED_READS, previous)
