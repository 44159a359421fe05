"""Base views of the trace, shared by all workload jobs.

The trace delivers some events more than once. Each view selects only the columns a job needs
before deduplicating, so wide parameter strings are shuffled only by jobs that use them, and
duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import equals_ignoring_case

# Trace values that identify a completed call and a call that is not a connection reset.
COMPLETED_CALL = "rpc_completed"
NO_RESET = "None"


def is_run() -> Column:
    """Return a predicate for runs: completed calls with a non-null query hash and duration."""
    is_completed = F.col("event_name") == COMPLETED_CALL
    return is_completed & F.isnotnull("query_hash") & F.isnotnull("duration_us")


def is_user_call(database: str) -> Column:
    """Match completed calls to `database`, excluding system calls and connection resets."""
    return (
        (F.col("event_name") == COMPLETED_CALL)
        & (F.col("connection_reset_option") == NO_RESET)
        & ~F.col("is_system")
        & equals_ignoring_case(F.col("database_name"), database)
    )


def deduplicate_events(trace: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `event_id` and the given columns, then drop duplicate rows."""
    return trace.select("event_id", *columns).distinct()


def runs(trace: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct runs with `event_id`, `query_hash`, `duration_us` and the given columns."""
    return deduplicate_events(
        trace.where(is_run()), "query_hash", "duration_us", *columns
    )
