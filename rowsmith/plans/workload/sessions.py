"""Client session analysis: call sequences, parameter diversity, load tests and concurrency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions import times
from rowsmith.operators.spells import (
    SLOT_COLUMN,
    SESSION_COLUMN,
    merged_span_aggregates,
    sessionise,
    time_slot,
    time_span_aggregates,
)
from rowsmith.operators.windows import Lag, RunningSum, apply_distributed_window
from rowsmith.plans.workload.events import deduplicate_events, is_user_call, runs
from rowsmith.sources.scratch import snapshot


def build_call_sequence(trace_df: DataFrame, database: str) -> DataFrame:
    """Return each user call's sequence number and previous event ID within its session."""
    calls_df = trace_df.where(is_user_call(database) & F.isnotnull("session_id"))
    return apply_distributed_window(
        deduplicate_events(calls_df, "session_id", "ts"),
        keys=["session_id"],
        order=["ts", "event_id"],
        seq=RunningSum(F.lit(1)),
        previous_event_id=Lag(F.col("event_id")),
    )


def compute_parameter_diversity(trace_df: DataFrame, database: str) -> DataFrame:
    """Count distinct parameters per session and query, flagging those that repeat one value."""
    group_keys = ["session_id", "query_hash", "parameter_text"]
    calls_df = deduplicate_events(
        trace_df.where(is_user_call(database)).dropna(subset=group_keys), *group_keys
    )
    top_parameter = F.min(F.struct(-F.col("count"), "parameter_text"))["parameter_text"]
    return (
        calls_df.groupBy(*group_keys)
        .count()
        .groupBy("session_id", "query_hash")
        .agg(
            F.sum("count").alias("calls"),
            F.count("*").alias("distinct_parameters"),
            top_parameter.alias("top_parameter"),
            F.max("count").alias("top_calls"),
        )
        .withColumn(
            "is_stuck", (F.col("calls") > 1) & (F.col("distinct_parameters") == 1)
        )
    )


def summarize_load_tests(
    trace_df: DataFrame, client_app: str, session_gap: timedelta
) -> DataFrame:
    """Sessionize `client_app` runs by query and return each test's size, latency and throughput."""
    session_stats_df = snapshot(
        runs(trace_df.where(F.col("client_app_name") == client_app), "session_id", "ts")
        .groupBy("query_hash", time_slot("ts", session_gap), "session_id")
        .agg(
            *time_span_aggregates("ts"),
            F.count("*").alias("runs"),
            F.sum("duration_us").alias("total_us"),
        )
    )
    slots_df = session_stats_df.groupBy("query_hash", SLOT_COLUMN).agg(
        *merged_span_aggregates()
    )
    load_tests_df = sessionise(slots_df, ["query_hash"], session_gap).select(
        "query_hash", SLOT_COLUMN, SESSION_COLUMN
    )
    elapsed_seconds = (
        times.micros_between(F.col("first_ts"), F.col("last_ts"))
        / times.MICROS_PER_SECOND
    )
    return (
        session_stats_df.join(load_tests_df, ["query_hash", SLOT_COLUMN])
        .groupBy("query_hash", SESSION_COLUMN)
        .agg(
            *merged_span_aggregates(),
            F.sum("runs").alias("executions"),
            F.count_distinct("session_id").alias("sessions"),
            (F.sum("total_us") / F.sum("runs")).alias("mean_us"),
        )
        .withColumn("per_second", F.try_divide(F.col("executions"), elapsed_seconds))
        .drop(SESSION_COLUMN)
    )


def compute_hourly_concurrency(trace_df: DataFrame) -> DataFrame:
    """Compute runs started and peak concurrency at run start, per database and hour.

    Uses a sweep line: a running sum of +1 at each start and -1 at each end. Ends sort before
    starts at the same timestamp, so back-to-back runs do not count as overlapping.
    """
    runs_df = runs(
        trace_df.where("database_id IS NOT NULL AND duration_us > 0"),
        "database_id",
        "ts",
    )
    step = F.col("step")
    boundary_us = times.epoch_micros(F.col("ts")) - F.when(
        step > 0, F.col("duration_us")
    ).otherwise(0)
    boundaries_df = runs_df.withColumn("step", F.explode(F.lit([1, -1]))).select(
        "database_id", boundary_us.alias("instant"), step, "event_id"
    )
    concurrency_df = apply_distributed_window(
        boundaries_df,
        ["database_id"],
        ["instant", "step", "event_id"],
        active=RunningSum(step),
    )
    hour_start = times.floor_micros(F.col("instant"), timedelta(hours=1))
    return (
        concurrency_df.where(step > 0)
        .groupBy("database_id", hour_start.alias("hour_start"))
        .agg(F.count("*").alias("runs_started"), F.max("active").alias("peak_active"))
        .withColumn("hour_start", times.from_epoch_micros(F.col("hour_start")))
    )
