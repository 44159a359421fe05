"""Persistent per-query run counts and duration statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.spells import merged_span_aggregates
from rowsmith.plans.workload.events import is_run
from rowsmith.sources.layouts import Unsorted
from rowsmith.sources.store import Store, StoredTable

COUNTED_RUNS = StoredTable(
    "counted_runs",
    "event_id bigint, ts timestamp_ntz, query_hash string, duration_us bigint",
    Unsorted("event_id"),
)
STATISTICS = StoredTable(
    "statistics",
    "query_hash string, runs bigint, total_us bigint, mean_us double, min_us bigint, "
    "max_us bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
)

_DURATION_COLUMNS = ("total_us", "mean_us", "min_us", "max_us")


class RuntimeStats:
    """Per-query statistics in a store, committed atomically with the runs they cover.

    Each batch only appends partial aggregates, which are merged on read until compaction.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    def read(self) -> DataFrame:
        return _combine(self.store.read(STATISTICS))

    def take_in(self, trace_df: DataFrame) -> None:
        """Ingest a batch of trace events, skipping runs already counted in earlier batches."""
        with self.store.change() as txn:
            run_stats_df = txn.admit(COUNTED_RUNS, trace_df.where(is_run())).select(
                "query_hash",
                F.lit(1).alias("runs"),
                *(F.col("duration_us").alias(name) for name in _DURATION_COLUMNS),
                *(F.col("ts").alias(name) for name in ("first_ts", "last_ts")),
            )
            txn.append(STATISTICS, _combine(run_stats_df))

    def compact(self) -> None:
        """Merge the per-batch aggregates into one row per query."""
        with self.store.change() as txn:
            txn.replace(STATISTICS, _combine(txn.read(STATISTICS)))


def _combine(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy("query_hash").agg(
        F.sum("runs").alias("runs"),
        F.sum("total_us").alias("total_us"),
        (F.sum("total_us") / F.sum("runs")).alias("mean_us"),
        F.min("min_us").alias("min_us"),
        F.max("max_us").alias("max_us"),
        *merged_span_aggregates(),
    )
