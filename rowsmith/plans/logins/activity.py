"""Distinct active employee counts: exact over a rolling window, or estimated from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.sources.scratch import temporary_snapshot
from rowsmith.sources.store import Store, StoredTable

# 2**14 registers make a sketch of about 8 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14

DAILY_SKETCHES = StoredTable(
    "daily_sketches", "login_date date, logins bigint, employees binary"
)


def _get_login_dates(log: DataFrame) -> DataFrame:
    day = F.col("last_login").cast("date").alias("login_date")
    return log.where(F.isnotnull("last_login")).select("employee_id", day)


def compute_rolling_activity(log: DataFrame, days: int) -> DataFrame:
    """Count logins, daily active employees and rolling `days`-day active employees per login date.

    Each active day starts an interval that lasts until the employee's next active day, capped at
    `days`. An employee's intervals never overlap, so summing them counts each employee once without
    a distinct count per date. The window processes one row per employee and day regardless of how
    often they log in.
    """
    day = F.col("login_date")
    next_day = F.lead(day).over(Window.partitionBy("employee_id").orderBy(day))
    intervals = (
        _get_login_dates(log)
        .groupBy("employee_id", day)
        .count()
        .withColumn("length", F.least(F.date_diff(next_day, day), F.lit(days)))
        .groupBy(day, "length")
        .agg(F.sum("count").alias("logins"), F.count("*").alias("employees"))
    )
    is_login_day = F.col("later") == 0
    return (
        intervals.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add(day, F.col("later")).alias("login_date"))
        .agg(
            F.sum(F.when(is_login_day, F.col("logins"))).alias("logins"),
            F.sum(F.when(is_login_day, F.col("employees"))).alias("active_day"),
            F.sum("employees").alias(f"active_{days}_days"),
        )
        .where(F.isnotnull("logins"))
    )


class ActivitySketches:
    """Persisted HyperLogLog sketches of active employees, one per day."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def summarise(self, log: DataFrame) -> None:
        """Upsert a sketch for each day in `log`, leaving other days unchanged.

        `log` must contain all logins for each day it covers.
        """
        sketch = F.hll_sketch_agg("employee_id", SKETCH_PRECISION).alias("employees")
        sketches = (
            _get_login_dates(log)
            .groupBy("login_date")
            .agg(F.count("*").alias("logins"), sketch)
        )
        with temporary_snapshot(
            sketches
        ) as updates, self.store.change() as transaction:
            unchanged = transaction.read(DAILY_SKETCHES).join(
                updates, "login_date", "anti"
            )
            transaction.replace(DAILY_SKETCHES, unchanged.union(updates))

    def estimates(self) -> DataFrame:
        """Roll up the sketches to logins and estimated active employees per day, month and year."""
        day = F.col("login_date")
        period_starts = {
            "day": day,
            "month": F.trunc(day, "month"),
            "year": F.trunc(day, "year"),
        }
        periods = [
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        ]
        return (
            self.store.read(DAILY_SKETCHES)
            .select(F.inline(F.array(*periods)), "logins", "employees")
            .groupBy("grain", "period_start")
            .agg(
                F.sum("logins").alias("logins"),
                F.hll_sketch_estimate(F.hll_union_agg("employees")).alias(
                    "active_employees"
                ),
            )
        )
