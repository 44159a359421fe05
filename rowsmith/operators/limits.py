"""Limit and top-k operators for cases where a plain `orderBy(...).limit(n)` is not enough."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.slicing import (
    RangeBounds,
    collect_keys_as_json,
    cap_summary_tasks,
    sample_range_bounds,
)
from rowsmith.sources.scratch import snapshot

# Maximum number of keys to sort in a single task.
MAX_SORTED_KEYS = 250_000

_OVERFETCH_FACTOR = 4


def distributed_limit(
    df: DataFrame, order_cols: Sequence[str], wanted: int, row_count: int | None = None
) -> DataFrame:
    """Return the first `wanted` rows by ascending `order_cols`, which must form a unique key.

    `wanted` may be in the billions, and `limit` would move all of those rows to a single task.
    This finds the cutoff key from the key columns alone, then filters the scan on it. `row_count`
    is the number of input rows, if known.
    """
    row_count = df.count() if row_count is None else row_count
    if wanted <= 0:
        return df.limit(0)
    if wanted >= row_count:
        return df
    keys_df = df.select(*order_cols)
    cutoff_key = _find_nth_key(keys_df, wanted, row_count)
    return df.where(
        RangeBounds(F.struct(*order_cols), [cutoff_key], keys_df.schema).holds(0)
    )


def _find_nth_key(keys_df: DataFrame, rank: int, row_count: int) -> str:
    """Find the key at a 1-based `rank` by narrowing the range until it is small enough to sort."""
    while row_count > MAX_SORTED_KEYS:
        bounds = sample_range_bounds(keys_df, keys_df.columns, row_count)
        sizes = bounds.sizes(keys_df)
        index = bisect_left(list(accumulate(sizes)), rank)
        if sizes[index] == row_count:
            raise ValueError(f"the order {keys_df.columns} is not unique")
        keys_df = snapshot(keys_df.where(bounds.holds(index)))
        rank = rank - sum(sizes[:index])
        row_count = sizes[index]
    [key] = collect_keys_as_json(
        keys_df.orderBy(*keys_df.columns).offset(rank - 1).limit(1)
    )
    return key


def top_k_distinct(
    df: DataFrame, order_col: str, tie_breaker: Column, wanted: int
) -> DataFrame:
    """Return the top `wanted` distinct rows by non-null `order_col`, for a small `wanted`.

    Deduplicating first would shuffle the whole table. Instead, an overfetched top-k finds a
    threshold that enough distinct rows meet, and only rows at or above it are deduplicated. If
    the overfetch has too few distinct rows to give a threshold, all rows are deduplicated.
    """
    sort_order = [F.desc(order_col), tie_breaker]
    overfetched = (
        cap_summary_tasks(df)
        .orderBy(*sort_order)
        .limit(wanted * _OVERFETCH_FACTOR)
        .distinct()
    )
    threshold = overfetched.agg(
        F.when(F.count("*") >= wanted, F.min(order_col))
    ).scalar()
    candidates = df.where(F.col(order_col) >= F.coalesce(threshold, F.col(order_col)))
    return candidates.distinct().orderBy(*sort_order).limit(wanted)
