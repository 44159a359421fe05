"""Integer sets stored as bitmaps of 64-bit words, which compresses dense ids 64-fold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def bitmap_word_base(col_name: str) -> Column:
    """Round each value down to the first integer covered by its bitmap word."""
    return F.col(col_name).cast("bigint").bitwiseAND(-WORD_BITS)


def bitmap_word_mask(col_name: str) -> Column:
    """Aggregate one word's values into a bitmask: bit i is set if base + i is present."""
    bit = F.col(col_name).bitwiseAND(WORD_BITS - 1).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
