"""Lookups and reports over employees and their logins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil
from operator import index

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import add_days, resolve_load_time, timestamp_literal
from rowsmith.operators.limits import distributed_limit
from rowsmith.plans.logins.tables import ADMIN_LEVEL, LOGIN_CONTENT_COLUMNS


def get_logins_at_levels(
    log: DataFrame, employees: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return logins at the given permission levels, sorted by level, time and descending name."""
    filtered_employees = employees.where(
        F.col("permission_level").isin([index(level) for level in levels])
    )
    joined = log.join(
        filtered_employees.select("employee_id", "user_name", "permission_level"),
        "employee_id",
    )
    # `log_id` breaks ties, so a hot account's identical login times can span sort partitions.
    sort_keys = [
        "permission_level",
        F.asc_nulls_first("last_login"),
        F.desc("user_name"),
        "log_id",
    ]
    return joined.orderBy(*sort_keys).select(
        "permission_level", "user_name", "last_login", "notes", "created_date"
    )


def get_logins_for_employee(log: DataFrame, employee_id: int) -> DataFrame:
    """Return the login times and notes for one employee."""
    return log.where(F.col("employee_id") == index(employee_id)).select(
        "last_login", "notes"
    )


def get_logins_for_employees(log: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Return the logins for every employee in `employee_ids` using a single semi join."""
    matched = log.join(employee_ids.select("employee_id"), "employee_id", "semi")
    return matched.select(*LOGIN_CONTENT_COLUMNS)


def get_employees_in_range(
    employees: DataFrame, after_id: int, max_id: int, limit: int
) -> DataFrame:
    """Return ids and names of the first `limit` employees by id in (`after_id`, `max_id`]."""
    return employees.sparkSession.sql(
        """
        SELECT employee_id, user_name FROM {employees}
        WHERE employee_id > :above AND employee_id <= :up_to
        ORDER BY employee_id LIMIT :row_limit
        """,
        {"above": index(after_id), "up_to": index(max_id), "row_limit": index(limit)},
        employees=employees,
    )


def get_last_day_logins(log: DataFrame) -> DataFrame:
    """Return the logins from the most recent login date."""
    [last_day] = log.agg(F.max("last_login").cast("date")).first()
    is_on_last_day = F.col("last_login") >= F.lit(last_day).cast("timestamp_ntz")
    return log.where(is_on_last_day).select("log_id", *LOGIN_CONTENT_COLUMNS)


def get_oldest_logins(log: DataFrame, fraction: Fraction) -> DataFrame:
    """Return the oldest `fraction` of logins with a non-null time, breaking ties by lowest id."""
    timestamped = log.where(F.isnotnull("last_login")).select(
        "log_id", *LOGIN_CONTENT_COLUMNS
    )
    row_count = timestamped.count()
    return distributed_limit(
        timestamped, ["last_login", "log_id"], ceil(row_count * fraction), row_count
    )


def get_latest_logins(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Return every employee with their most recent login, or with nulls if they have none."""
    latest = (
        log.where(F.isnotnull("last_login"))
        .groupBy("employee_id")
        .agg(F.max(F.struct("last_login", "log_id", "notes")).alias("latest"))
    )
    return employees.join(latest, "employee_id", "left").select(
        "employee_id", "user_name", "latest.log_id", "latest.last_login", "latest.notes"
    )


def find_dormant_admins(
    log: DataFrame, employees: DataFrame, as_of: datetime, idle_threshold: timedelta
) -> DataFrame:
    """Return the administrators who have not logged in since `as_of - idle_threshold`."""
    admins = employees.where(F.col("permission_level") == ADMIN_LEVEL)
    admin_logins = log.join(admins, "employee_id", "semi")
    latest = admin_logins.groupBy("employee_id").agg(
        F.max("last_login").alias("latest_login")
    )
    latest_login = F.col("latest_login")
    idle_days = F.date_diff(F.lit(as_of.date()), latest_login.cast("date"))
    return (
        admins.join(latest, "employee_id", "left")
        .where(
            latest_login.isNull()
            | (latest_login < timestamp_literal(as_of - idle_threshold))
        )
        .select("employee_id", "user_name", latest_login, idle_days.alias("idle_days"))
    )


def noted_logins(log: DataFrame) -> DataFrame:
    """Return the logins with non-null notes, including the login date and note length."""
    return log.where(F.isnotnull("notes")).select(
        "log_id",
        "employee_id",
        F.col("last_login").cast("date").alias("login_date"),
        F.col("notes").alias("note_text"),
        F.length("notes").alias("note_length"),
    )


def rebase_logins(log: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Shift timestamps by whole days so that the latest login falls on the load date."""
    load_date = F.lit(resolve_load_time(load_time).date())
    last_day = log.agg(F.max("last_login").cast("date")).scalar()
    shift_days = F.col("shift_days")
    return log.withColumn(
        "shift_days", F.zeroifnull(F.date_diff(load_date, last_day))
    ).select(
        "log_id",
        shift_days,
        add_days(F.col("last_login"), shift_days).alias("shifted_login"),
        add_days(F.col("created_date"), shift_days).alias("shifted_created"),
    )
