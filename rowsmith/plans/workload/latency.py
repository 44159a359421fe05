"""Query latency metrics: daily totals, percentiles, and breakdowns by result size or cache state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import MICROS_PER_MINUTE
from rowsmith.operators.limits import top_k_distinct
from rowsmith.operators.quantiles import exact_percentiles
from rowsmith.operators.spells import is_session_start, time_slot, time_span_aggregates
from rowsmith.plans.workload.events import is_run, runs

PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}


def _run_date() -> Column:
    return F.col("ts").cast("date").alias("run_date")


def compute_daily_cost(trace: DataFrame) -> DataFrame:
    """Compute each query's daily run count and total duration, grouping runs by their end date."""
    return (
        runs(trace, _run_date())
        .groupBy("query_hash", "run_date")
        .agg(F.count("*").alias("runs"), F.sum("duration_us").alias("total_us"))
        .withColumn("total_minutes", F.col("total_us") / MICROS_PER_MINUTE)
    )


def compute_percentiles_per_query(trace: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and p99 durations for each query."""
    percentiles = exact_percentiles(
        runs(trace), ["query_hash"], "duration_us", PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "runs")


def estimate_percentiles_per_app(trace: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily duration percentiles per client app, with rank error at most 1/`accuracy`."""
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    estimates = F.percentile_approx("duration_us", quantiles, accuracy)
    return (
        runs(trace, "client_app_name", _run_date())
        .groupBy("client_app_name", "run_date")
        .agg(
            F.count("*").alias("runs"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def aggregate_by_result_size(trace: DataFrame) -> DataFrame:
    """Aggregate duration and reads by query and `size_band`, the digit count of `row_count`."""
    row_count = F.col("row_count")
    band = (
        F.when(row_count > 0, F.length(row_count.cast("string")))
        .otherwise(0)
        .alias("size_band")
    )
    return (
        runs(trace.where(row_count.isNotNull()), band, "logical_reads")
        .groupBy("query_hash", "size_band")
        .agg(
            F.count("*").alias("runs"),
            F.avg("duration_us").alias("mean_us"),
            F.max("duration_us").alias("max_us"),
            F.avg("logical_reads").alias("mean_reads"),
        )
    )


def compare_warm_and_cold_runs(trace: DataFrame, cache_ttl: timedelta) -> DataFrame:
    """Compare each query's run count and mean duration with a warm and a cold cache.

    A run is warm if the query last ran with the same parameters within `cache_ttl`. In a time
    bucket of that length, every run after the first is warm, so runs are pre-aggregated per bucket
    and only each bucket's first run is compared with the previous bucket.
    """
    cache_keys = ["query_hash", "parameter_text"]
    buckets = (
        runs(trace.where(F.isnotnull("parameter_text")), "parameter_text", "ts")
        .groupBy(*cache_keys, time_slot("ts", cache_ttl))
        .agg(
            *time_span_aggregates("ts"),
            F.count("*").alias("runs"),
            F.sum("duration_us").alias("total_us"),
            F.min_by("duration_us", F.struct("ts", "event_id")).alias("opening_us"),
        )
        .withColumn(
            "cold_us",
            F.when(is_session_start(cache_keys, cache_ttl), F.col("opening_us")),
        )
    )
    cold_runs = F.count("cold_us")
    warm_runs = F.sum("runs") - cold_runs
    warm_us = F.sum(F.col("total_us") - F.zeroifnull("cold_us"))
    return buckets.groupBy("query_hash").agg(
        warm_runs.alias("warm_runs"),
        cold_runs.alias("cold_runs"),
        F.try_divide(warm_us, warm_runs).alias("warm_mean_us"),
        F.avg("cold_us").alias("cold_mean_us"),
    )


def get_slowest_runs(trace: DataFrame, catalog: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` slowest runs with their rank, parameters and query text, if available."""
    detail_columns = ["ts", "query_hash", "parameter_text", "duration_us"]
    candidates = trace.where(is_run()).select("event_id", *detail_columns)
    top_runs = top_k_distinct(candidates, "duration_us", F.col("event_id"), limit)
    # At most `limit` rows remain, so they can be ranked in a single sorted array.
    sort_key = F.struct(F.bitwise_not("duration_us"), "event_id", *detail_columns)
    ranked = top_runs.agg(F.sort_array(F.collect_list(sort_key)).alias("calls")).select(
        F.posexplode("calls").alias("place", "call")
    )
    return (
        ranked.select("call.*", (F.col("place") + 1).alias("rank_no"))
        .join(catalog, "query_hash", "left")
        .select("event_id", "rank_no", *detail_columns, "query_text")
    )
