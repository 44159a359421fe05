"""Approximate detection of a column's most frequent values (heavy hitters)."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.slicing import cap_summary_tasks
from rowsmith.sources.definitions import quote_identifier

# A sketch with m counters has an error of at most about 3.5 / m of the row count, so using
# _COUNTERS_PER_SHARE / min_share counters keeps the error below min_share / 8.
_COUNTERS_PER_SHARE = 30


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each `value` in at least `min_share` of the non-null rows, with its `estimated_rows`.

    Values above half that threshold may also be returned. A single pass builds a fixed-size
    frequent-items sketch per task, so there is no shuffle by key, regardless of cardinality.
    """
    top_k = ceil(2 / min_share)
    num_counters = ceil(_COUNTERS_PER_SHARE / min_share)
    sketch = cap_summary_tasks(df.select(column).dropna()).agg(
        F.expr(
            f"approx_top_k({quote_identifier(column)}, {top_k}, {num_counters})"
        ).alias("top"),
        F.count("*").alias("rows"),
    )
    return (
        sketch.select("rows", F.inline("top"))
        .where(F.col("count") >= F.col("rows") * (0.75 * min_share))
        .select(F.col("item").alias("value"), F.col("count").alias("estimated_rows"))
    )
