"""Forecasting daily logins per permission level.

The log is scanned once and aggregated to a count per level and day. The forecast is the level's
mean for that weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.sources.scratch import snapshot


def forecast_logins(
    log: DataFrame,
    employees: DataFrame,
    horizon_days: int,
    hold_out: bool = False,
    trend: bool = False,
) -> DataFrame:
    """Predict each level's daily logins for the `horizon_days` after the training period.

    With `hold_out`, the last `horizon_days` of the log are excluded from training and predicted, so
    the forecast can be evaluated against `actual_logins`. Otherwise it starts after the log ends.

    With `trend`, the linear trend in total login volume is extrapolated. This suits steady growth,
    but treats a temporary spike as a lasting trend.
    """
    levels = employees.select("employee_id", "permission_level")
    day = F.col("day")
    daily_counts = snapshot(
        log.where(F.isnotnull("last_login"))
        .join(levels, "employee_id")
        .groupBy(
            "permission_level",
            F.unix_date(F.col("last_login").cast("date")).alias("day"),
        )
        .agg(F.count("*").alias("logins"))
    )
    first_day, last_day = (
        bound or 0 for bound in daily_counts.agg(F.min(day), F.max(day)).first()
    )
    cutoff = last_day - horizon_days if hold_out else last_day
    training = daily_counts.where(day <= cutoff)

    weekday = F.pmod(day, F.lit(7)).alias("weekday")
    weekday_totals = training.groupBy("permission_level", weekday).agg(
        F.sum("logins").alias("total")
    )
    # Count the training days on the same weekday as the forecast day, including days with no logins.
    weekday_count = F.floor((day - first_day) / 7) - F.floor((day - cutoff - 1) / 7)
    weekday_mean = F.zeroifnull(F.try_divide(F.col("total"), weekday_count))
    trend_factor = _fit_trend_factor(training, first_day, cutoff) if trend else 1.0
    return (
        training.select("permission_level")
        .distinct()
        .withColumn(
            "day",
            F.explode(F.sequence(F.lit(cutoff + 1), F.lit(cutoff + horizon_days))),
        )
        .select("*", weekday)
        .join(weekday_totals, ["permission_level", "weekday"], "left")
        .join(daily_counts, ["permission_level", "day"], "left")
        .select(
            "permission_level",
            F.date_from_unix_date(day).alias("login_date"),
            F.when(day <= last_day, F.zeroifnull("logins")).alias("actual_logins"),
            (weekday_mean * trend_factor).alias("predicted_logins"),
        )
    )


def _fit_trend_factor(training: DataFrame, first_day: int, cutoff: int) -> Column:
    """Estimate a day's volume relative to the training mean from a linear fit of weekly totals."""
    num_weeks = (cutoff - first_day + 1) // 7
    weeks_ago = F.floor((cutoff - F.col("day")) / 7).alias("age")
    zero_filled_weeks = training.sparkSession.range(num_weeks).select("id", F.lit(0))
    weekly_totals = (
        training.select(weeks_ago, "logins")
        .union(zero_filled_weeks)
        .where(F.col("age") < num_weeks)
        .groupBy("age")
        .agg(F.sum("logins").alias("logins"))
    )
    mean, slope = weekly_totals.agg(
        F.avg("logins"), F.regr_slope("logins", "age")
    ).first()
    daily_growth_rate = -slope / mean / 7 if slope else 0
    return F.greatest(
        1 + daily_growth_rate * (F.col("day") - (first_day + cutoff) / 2), F.lit(0.0)
    )
