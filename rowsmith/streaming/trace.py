"""Streaming jobs that analyze trace events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import (
    floor_time,
    micros,
    micros_between,
    timestamp_literal,
)
from rowsmith.operators.joins import distinct_after_join
from rowsmith.operators.spells import (
    SLOT_COLUMN,
    SESSION_COLUMN,
    merged_span_aggregates,
    sessionise,
    time_slot,
    time_span_aggregates,
)
from rowsmith.plans.workload.events import is_run, runs
from rowsmith.plans.workload.runtime_stats import COUNTED_RUNS
from rowsmith.sources.layouts import Daily, Unsorted
from rowsmith.sources.store import Transaction, Store, StoredTable
from rowsmith.streaming.jobs import StreamJob

HOURLY_STATS = StoredTable(
    "hourly_stats",
    "query_hash string, hour_start timestamp_ntz, runs bigint, total_us bigint, max_us bigint",
    Daily("hour_start"),
)
SESSION_EVENTS = StoredTable(
    "session_events",
    "event_id bigint, ts timestamp_ntz, session_id bigint, duration_us bigint",
    Unsorted("event_id"),
)
ACTIVITY_WINDOWS = StoredTable(
    "spells",
    "session_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, event_count bigint, "
    "busy_us bigint",
    Daily("last_ts", since="first_ts"),
)
BASELINES = StoredTable(
    "baselines", "query_hash string, runs bigint, total_us decimal(30,0)"
)
ALERTS = StoredTable(
    "alerts", f"{COUNTED_RUNS.schema}, baseline_us double", Unsorted("event_id")
)
_LINK_SCHEMA = (
    "event_id bigint, parent_event_id bigint, ts timestamp_ntz, query_hash string"
)
LINKED_EVENTS = StoredTable("linked_events", _LINK_SCHEMA, Unsorted("event_id"))
PENDING_CHILD_EVENTS = StoredTable(
    "early_effects", _LINK_SCHEMA, Unsorted("parent_event_id")
)
PAIRS = StoredTable(
    "pairs",
    "event_id bigint, parent_event_id bigint, query_hash string, parent_query_hash string, "
    "lag_us bigint",
    Unsorted("event_id"),
)


class HourlyQueryStats(StreamJob):
    """Aggregate run counts and durations per query and clock hour, including late-arriving runs."""

    output = HOURLY_STATS
    memory = (COUNTED_RUNS,)

    def select(self, source: DataFrame) -> DataFrame:
        return COUNTED_RUNS.conform(source.where(is_run()))

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        per_run_stats = txn.admit(COUNTED_RUNS, batch).select(
            "query_hash",
            floor_time(F.col("ts"), timedelta(hours=1)).alias("hour_start"),
            F.lit(1).alias("runs"),
            F.col("duration_us").alias("total_us"),
            F.col("duration_us").alias("max_us"),
        )
        txn.fold(HOURLY_STATS, per_run_stats, self._combine)

    @staticmethod
    def _combine(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy("query_hash", "hour_start").agg(
            F.sum("runs").alias("runs"),
            F.sum("total_us").alias("total_us"),
            F.max("max_us").alias("max_us"),
        )


class SessionActivityWindows(StreamJob):
    """Maintain activity windows per connection. A late event may extend a window or merge two."""

    output = ACTIVITY_WINDOWS
    memory = (SESSION_EVENTS,)

    def __init__(
        self, store: Store, session_gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(store)
        self.pause = session_gap

    def select(self, source: DataFrame) -> DataFrame:
        return SESSION_EVENTS.conform(source.where(F.isnotnull("session_id")))

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        slots = (
            txn.admit(SESSION_EVENTS, batch)
            .groupBy("session_id", time_slot("ts", self.pause))
            .agg(
                *time_span_aggregates("ts"),
                F.count("*").alias("event_count"),
                F.zeroifnull(F.sum("duration_us")).alias("busy_us"),
            )
            .drop(SLOT_COLUMN)
        )
        txn.rewrite(
            ACTIVITY_WINDOWS,
            self._reach(slots),
            lambda stored: self._merge(stored.union(slots)),
        )

    def _reach(self, slots: DataFrame) -> DataFrame:
        """Return the dates on which a stored window must be active to merge with the new events."""
        session_gap = F.lit(self.pause)
        start_ts = F.col("first_ts") - session_gap
        end_ts = F.col("last_ts") + session_gap
        days = F.sequence(start_ts.cast("date"), end_ts.cast("date"))
        return slots.select(F.explode(days).alias(ACTIVITY_WINDOWS.layout.key))

    def _merge(self, spans: DataFrame) -> DataFrame:
        return (
            sessionise(spans, ["session_id"], self.pause)
            .groupBy("session_id", SESSION_COLUMN)
            .agg(
                *merged_span_aggregates(),
                F.sum("event_count").alias("event_count"),
                F.sum("busy_us").alias("busy_us"),
            )
        )


class RegressionAlerts(StreamJob):
    """Alert on each run since `cutover` that took more than `factor` times its query's baseline."""

    output = ALERTS

    def __init__(self, store: Store, cutover: datetime, factor: int = 3) -> None:
        super().__init__(store)
        self.cutover = cutover
        self.factor = factor

    def store_baselines(self, events: DataFrame, min_runs: int = 5) -> None:
        """Store a mean-duration baseline for queries with at least `min_runs` pre-cutover runs."""
        baselines = (
            runs(events.where(F.col("ts") < timestamp_literal(self.cutover)))
            .groupBy("query_hash")
            .agg(
                F.count("*").alias("runs"), F.sum(_decimal_duration()).alias("total_us")
            )
            .where(F.col("runs") >= min_runs)
        )
        with self.store.change() as txn:
            txn.replace(BASELINES, baselines)

    def select(self, source: DataFrame) -> DataFrame:
        is_post_cutover_run = is_run() & (
            F.col("ts") >= timestamp_literal(self.cutover)
        )
        return COUNTED_RUNS.conform(source.where(is_post_cutover_run))

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        if not txn.has(BASELINES):
            raise LookupError("store_baselines must run before the stream starts")
        total_us = F.col("total_us")
        run_count = F.col("runs")
        alerts = (
            txn.read(BASELINES)
            .join(batch, "query_hash")
            .where(_decimal_duration() * run_count > total_us * self.factor)
            .withColumn("baseline_us", total_us.cast("double") / run_count)
        )
        txn.admit(ALERTS, distinct_after_join(ALERTS.conform(alerts)))


def _decimal_duration() -> Column:
    """Cast the duration to decimal so that sums and products do not overflow or lose precision."""
    return F.col("duration_us").cast("decimal(20,0)")


class CausalPairs(StreamJob):
    """Join each event to its parent at most `max_lag` earlier, regardless of arrival order.

    A child whose parent has not arrived is stored as pending. Every event is new in exactly one
    batch, so a pending row matches at most once and never needs to be deleted.
    """

    output = PAIRS
    memory = (LINKED_EVENTS, PENDING_CHILD_EVENTS)

    def __init__(
        self, store: Store, max_lag: timedelta = timedelta(minutes=10)
    ) -> None:
        super().__init__(store)
        self.max_lag = max_lag

    def select(self, source: DataFrame) -> DataFrame:
        return LINKED_EVENTS.conform(source)

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        new_events = txn.admit(LINKED_EVENTS, batch)
        children = new_events.where(F.col("parent_event_id") != F.col("event_id"))
        parent_ids = children.select(F.col("parent_event_id").alias("event_id"))
        parents = _as_parent_events(txn.read_near(LINKED_EVENTS, parent_ids))
        pending_children = txn.read_near(
            PENDING_CHILD_EVENTS, _as_parent_events(new_events)
        )
        pairs = (
            children.join(parents, "parent_event_id")
            .union(
                pending_children.join(_as_parent_events(new_events), "parent_event_id")
            )
            .withColumn("lag_us", micros_between(F.col("parent_ts"), F.col("ts")))
        )
        txn.append(PAIRS, pairs.where(F.col("lag_us").between(0, micros(self.max_lag))))
        txn.append(
            PENDING_CHILD_EVENTS, children.join(parents, "parent_event_id", "anti")
        )


def _as_parent_events(events: DataFrame) -> DataFrame:
    columns = ("event_id", "ts", "query_hash")
    return events.select(*(F.col(name).alias(f"parent_{name}") for name in columns))
