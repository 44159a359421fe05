"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_money(amount: Column) -> Column:
    """Cast to two decimal places, rounding half away from zero."""
    return amount.cast(MONEY_TYPE)


def multiply_money(amount: Column, factor: Decimal) -> Column:
    """Multiply in decimal arithmetic, then round to cents: 12.35 * 1.10 gives 13.59."""
    if not isinstance(factor, Decimal):
        raise TypeError(
            "factor must be a Decimal; a float would make the product inexact"
        )
    return to_money(amount * F.lit(factor))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)
