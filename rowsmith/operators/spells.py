"""Sessionisation: grouping events into sessions in which no gap exceeds a given maximum.

Events are pre-aggregated into time slots as long as the maximum gap. A slot cannot contain a
longer gap, so it belongs to exactly one session. The window then processes one row per slot, so
its input is bounded by the time range regardless of how many events a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.times import epoch_micros, floor_micros, micros, micros_between

SLOT_COLUMN = "slot"
SESSION_COLUMN = "spell"


def time_slot(time_column: str, max_gap: timedelta) -> Column:
    """Bucket a timestamp into a `slot` of length `max_gap`."""
    return floor_micros(epoch_micros(F.col(time_column)), max_gap).alias(SLOT_COLUMN)


def time_span_aggregates(time_column: str) -> list[Column]:
    """Return aggregates for the earliest and latest timestamps, as `first_ts` and `last_ts`."""
    return [F.min(time_column).alias("first_ts"), F.max(time_column).alias("last_ts")]


def merged_span_aggregates() -> list[Column]:
    """Return aggregates that merge several time spans into one enclosing span."""
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def is_session_start(keys: Sequence[str], max_gap: timedelta) -> Column:
    """Return whether a span starts more than `max_gap` after all earlier spans for its key end."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(
        micros_between(prev_end, F.col("first_ts")) > micros(max_gap), F.lit(True)
    )


def sessionise(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Add a per-key session number, `spell`, to each span (a time slot or an existing session)."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    flagged = spans.withColumn(SESSION_COLUMN, is_session_start(keys, max_gap))
    return flagged.withColumn(SESSION_COLUMN, F.count_if(SESSION_COLUMN).over(window))
