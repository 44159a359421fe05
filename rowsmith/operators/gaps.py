"""Gap detection in integer sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.bitmaps import WORD_BITS, bitmap_word_base, bitmap_word_mask
from rowsmith.operators.windows import Lag, apply_distributed_window


def find_gaps(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Find each range of missing integers between two existing values, per group.

    Values are packed into 64-bit masks before the shuffle, which deduplicates them and shrinks a
    dense sequence 64-fold. Returns the group columns, `gap_start`, `gap_end` and `missing_ids`.
    """
    bitmap_words = (
        df.dropna(subset=[column])
        .groupBy(*group_cols, bitmap_word_base(column).alias("base"))
        .agg(bitmap_word_mask(column).alias("mask"))
    )
    base = F.col("base")
    mask = F.col("mask")
    prev_max = F.col("before")
    word_max = base + (F.length(F.bin(mask)) - 1)
    bitmap_words = apply_distributed_window(
        bitmap_words, group_cols, ["base"], before=Lag(word_max)
    )

    offsets = F.sequence(F.lit(0), F.lit(WORD_BITS - 1))
    present_values = F.transform(
        F.filter(offsets, lambda offset: F.getbit(mask, offset) == 1),
        lambda offset: base + offset,
    )
    gap_candidates = bitmap_words.where(
        (F.bit_count(mask) < WORD_BITS) | (prev_max + 1 < base)
    )
    decoded = gap_candidates.select(
        *group_cols, "before", present_values.alias("present")
    )
    gap_ranges = F.zip_with(
        F.concat(F.array(prev_max), "present"),
        "present",
        lambda low, high: F.when(low < high - 1, F.array(low + 1, high - 1)),
    )
    gap = F.col("gap")
    return decoded.select(
        *group_cols, F.explode(F.array_compact(gap_ranges)).alias("gap")
    ).select(
        *group_cols,
        gap[0].alias("gap_start"),
        gap[1].alias("gap_end"),
        (gap[1] - gap[0] + 1).alias("missing_ids"),
    )
