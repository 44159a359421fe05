"""Arithmetic on timezone-naive timestamps.

Spark's `date_trunc`, `unix_micros` and `timestampdiff` first convert a `timestamp_ntz` to the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers use
only interval arithmetic, so their results are independent of the time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def resolve_load_time(load_time: datetime | None = None) -> datetime:
    """Return `load_time`, defaulting to the current local time, evaluated once."""
    return load_time or datetime.now()


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the epoch, without time zone conversion."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_micros(offset: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `epoch_micros`."""
    return timestamp_literal(EPOCH) + F.expr(_MICROSECOND) * offset


def floor_micros(offset: Column, interval: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of `interval`."""
    return offset - F.pmod(offset, F.lit(micros(interval)))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, such as an hour or 15 minutes."""
    return from_epoch_micros(floor_micros(epoch_micros(timestamp), interval))


def add_days(timestamp: Column, days: Column) -> Column:
    """Add calendar days, preserving the time of day. Fractional days are truncated."""
    return F.timestamp_add("DAY", days.cast("int"), timestamp.cast("timestamp_ntz"))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "month")
