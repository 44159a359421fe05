"""Named workload analysis queries over a directory of input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans.defaults import CUTOVER, DATABASE_NAME
from rowsmith.plans.workload import causality, changes, latency, models, sessions
from rowsmith.plans.workload.runtime_stats import RuntimeStats
from rowsmith.sources.inputs import read_input
from rowsmith.sources.store import Store


def _read_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "trace_events")


def query_runtime_stats(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the trace into a store and return per-query run counts and durations."""
    stats = RuntimeStats(Store(spark, store))
    stats.take_in(_read_trace(spark, sf_dir))
    return stats.read()


def daily_query_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each query's cost in minutes per day."""
    return latency.compute_daily_cost(_read_trace(spark, sf_dir))


def query_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact median and tail latency per query."""
    return latency.compute_percentiles_per_query(_read_trace(spark, sf_dir))


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per client application."""
    return latency.estimate_percentiles_per_app(_read_trace(spark, sf_dir))


def latency_by_result_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each query's duration and reads by the number of rows returned."""
    return latency.aggregate_by_result_size(_read_trace(spark, sf_dir))


def cache_warmth_effect(
    spark: SparkSession, sf_dir: str, warm_minutes: int = 10
) -> DataFrame:
    """Measure each query's warm-cache speedup when the same parameters were used recently."""
    return latency.compare_warm_and_cold_runs(
        _read_trace(spark, sf_dir), timedelta(minutes=warm_minutes)
    )


def slowest_calls(spark: SparkSession, sf_dir: str, limit: int = 100) -> DataFrame:
    """Return the `limit` slowest calls with their parameters and statement text."""
    return latency.get_slowest_runs(
        _read_trace(spark, sf_dir), read_input(spark, sf_dir, "query_catalog"), limit
    )


def before_after_compare(
    spark: SparkSession, sf_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Compare each query's latency before and after the cutover and flag regressions."""
    return changes.compare_before_after(_read_trace(spark, sf_dir), cutover)


def index_payoff(
    spark: SparkSession, sf_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Compare read time saved with write time added per table after the cutover."""
    catalog_df = read_input(spark, sf_dir, "query_catalog")
    return changes.compute_savings_per_table(
        _read_trace(spark, sf_dir), catalog_df, cutover
    )


def plan_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For queries with multiple plans, compute each plan's slowdown relative to the fastest."""
    return changes.compare_plans(_read_trace(spark, sf_dir))


def event_sequence(
    spark: SparkSession, sf_dir: str, database: str = DATABASE_NAME
) -> DataFrame:
    """Number each session's user calls in chronological order."""
    return sessions.build_call_sequence(_read_trace(spark, sf_dir), database)


def parameter_variety(
    spark: SparkSession, sf_dir: str, database: str = DATABASE_NAME
) -> DataFrame:
    """Report whether each session varies a query's parameters or repeats a single value."""
    return sessions.compute_parameter_diversity(_read_trace(spark, sf_dir), database)


def load_test_summary(
    spark: SparkSession,
    sf_dir: str,
    client_app: str = "load-driver",
    pause_seconds: int = 60,
) -> DataFrame:
    """Summarize executions, sessions, latency and throughput for each load test in the trace."""
    return sessions.summarize_load_tests(
        _read_trace(spark, sf_dir), client_app, timedelta(seconds=pause_seconds)
    )


def peak_concurrency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per database and hour."""
    return sessions.compute_hourly_concurrency(_read_trace(spark, sf_dir))


def causal_chain_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the root call of each event's causal chain."""
    return causality.find_chain_roots(_read_trace(spark, sf_dir))


def causal_inclusive_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each event's duration including all of its descendant calls."""
    return causality.compute_inclusive_cost(_read_trace(spark, sf_dir))


def query_latency_model(
    spark: SparkSession, sf_dir: str, train_until: datetime = datetime(2024, 1, 24)
) -> DataFrame:
    """Train on earlier calls and predict later calls' durations from their work metrics."""
    return models.predict_later_runs(_read_trace(spark, sf_dir), train_until)


def query_workload_clusters(
    spark: SparkSession, sf_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster queries by cost so that a load test can cover each cluster."""
    return models.cluster_queries_by_cost(_read_trace(spark, sf_dir), num_clusters)
