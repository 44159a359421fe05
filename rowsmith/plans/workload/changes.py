"""Measure the workload impact of a change, such as a new index or a different query plan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import MICROS_PER_MINUTE, timestamp_literal
from rowsmith.operators.joins import join_aggregate
from rowsmith.plans.workload.events import runs
from rowsmith.sources.scratch import snapshot

READ_KIND = "select"
WRITE_KINDS = ("insert", "update")


def compare_before_after(trace: DataFrame, cutover: datetime) -> DataFrame:
    """Compare each query's run count and mean duration before and after `cutover`."""
    is_before = F.col("early")
    duration = F.col("duration_us")
    mean_before = F.col("mean_before_us")
    mean_after = F.col("mean_after_us")
    return (
        runs(trace, (F.col("ts") < timestamp_literal(cutover)).alias("early"))
        .groupBy("query_hash")
        .agg(
            F.count_if(is_before).alias("runs_before"),
            F.count_if(~is_before).alias("runs_after"),
            F.avg(F.when(is_before, duration)).alias("mean_before_us"),
            F.avg(F.when(~is_before, duration)).alias("mean_after_us"),
        )
        .withColumn("speedup", F.try_divide(mean_before, mean_after))
        .withColumn("regressed", F.coalesce(mean_after > mean_before, F.lit(False)))
    )


def compute_savings_per_table(
    trace: DataFrame, catalog: DataFrame, cutover: datetime
) -> DataFrame:
    """Compute the read and write minutes saved per table since `cutover`.

    A query's saving is its reduction in mean duration times its post-cutover run count, and is
    negative for a regression. Queries that ran in only one period are excluded as not comparable.
    """
    kind = F.col("statement_kind")
    statements = catalog.where(
        F.isnotnull("table_name") & kind.isin(READ_KIND, *WRITE_KINDS)
    )
    reduction_us = F.col("mean_before_us") - F.col("mean_after_us")
    minutes_saved = reduction_us * F.col("runs_after") / MICROS_PER_MINUTE
    read_savings = F.sum(F.when(kind == READ_KIND, minutes_saved).otherwise(0.0))
    write_savings = F.sum(F.when(kind != READ_KIND, minutes_saved).otherwise(0.0))
    return (
        compare_before_after(trace, cutover)
        .where("runs_before > 0 AND runs_after > 0")
        .join(statements, "query_hash")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("queries"),
            read_savings.alias("read_minutes_saved"),
            write_savings.alias("write_minutes_saved"),
            (read_savings + write_savings).alias("net_minutes_saved"),
        )
    )


def compare_plans(trace: DataFrame) -> DataFrame:
    """For queries with multiple plans, compute each plan's slowdown relative to the fastest."""
    plan_stats = snapshot(
        runs(trace.where(F.isnotnull("plan_hash")), "plan_hash", "ts")
        .groupBy("query_hash", "plan_hash")
        .agg(
            F.count("*").alias("runs"),
            F.avg("duration_us").alias("mean_us"),
            F.min("ts").alias("first_ts"),
            F.max(F.struct("ts", "event_id")).alias("last_run"),
        )
    )
    query_stats = (
        plan_stats.groupBy("query_hash")
        .agg(
            F.count("*").alias("plans"),
            F.min("mean_us").alias("best_us"),
            F.max("last_run").alias("latest_run"),
        )
        .where("plans > 1")
    )
    return join_aggregate(plan_stats, query_stats, ["query_hash"]).select(
        "query_hash",
        "plan_hash",
        "runs",
        "mean_us",
        "first_ts",
        F.col("last_run.ts").alias("last_ts"),
        F.when(F.col("best_us") > 0, F.col("mean_us") / F.col("best_us")).alias(
            "slowdown"
        ),
        (F.col("last_run") == F.col("latest_run")).alias("is_current"),
    )
