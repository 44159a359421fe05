"""Generate synthetic employees and logins, and build the login database from scratch.

The generators map each row of a numbers table to one output row, without a shuffle.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.hashing import DeterministicRandom
from rowsmith.functions.text import alphabet_sequence, concat_null_as_empty
from rowsmith.functions.times import (
    EPOCH,
    add_days,
    resolve_load_time,
    timestamp_literal,
)
from rowsmith.operators.numbering import ROW_NUMBER_COLUMN, numbers
from rowsmith.operators.sampling import sample_from_marginals
from rowsmith.plans.logins.tables import ADMIN_LEVEL, EMPLOYEE_LOG, EMPLOYEES
from rowsmith.sources.catalog import Namespace, Table

# Data generation parameters. Tuples are inclusive (min, max) ranges.
FIRST_LETTER_RANGE = (1, 26)
GIVEN_NAME_LENGTH_RANGE = (6, 8)
FAMILY_NAME_LENGTH_RANGE = (7, 10)
ADMIN_INTERVAL = 1_000
NON_ADMIN_LEVEL_RANGE = (2, 20)
RARE_EMPLOYEE_ID = 1
RARE_EMPLOYEE_INTERVAL = 100_000
FIRST_LOGIN_DAY = datetime(2000, 1, 1)
LOGIN_DAY_OFFSET_RANGE = (0, 3_650)
NOTES_INTERVAL = 25
NOTES_LAST_LETTER = 52


class LoginDatabase(NamedTuple):
    employees: Table
    log: Table


def generate_employees(numbered: DataFrame, seed: int) -> DataFrame:
    """Generate one employee per row, with a `given.family` user name. Administrators are rare."""
    row_number = F.col(ROW_NUMBER_COLUMN)
    rng = DeterministicRandom(seed, row_number)

    def generate_name(part: str, length_range: tuple[int, int]) -> Column:
        start = rng.integer(f"{part} name start", *FIRST_LETTER_RANGE)
        return alphabet_sequence(
            start, rng.integer(f"{part} name length", *length_range)
        )

    user_name = concat_null_as_empty(
        generate_name("given", GIVEN_NAME_LENGTH_RANGE),
        ".",
        generate_name("family", FAMILY_NAME_LENGTH_RANGE),
    )
    level = F.when(row_number % ADMIN_INTERVAL == 0, ADMIN_LEVEL).otherwise(
        rng.integer("permission level", *NON_ADMIN_LEVEL_RANGE).cast("int")
    )
    return numbered.select(
        row_number.alias("employee_id"),
        user_name.alias("user_name"),
        level.alias("permission_level"),
    )


def generate_logins(numbered: DataFrame, employee_count: int, seed: int) -> DataFrame:
    """Generate one login per row. One employee is rare, so that lookups differ in selectivity."""
    row_number = F.col(ROW_NUMBER_COLUMN)
    rng = DeterministicRandom(seed, row_number)
    employee_id = F.lit(RARE_EMPLOYEE_ID).cast("bigint")
    if employee_count > RARE_EMPLOYEE_ID:
        other_id = rng.integer("login employee", RARE_EMPLOYEE_ID + 1, employee_count)
        employee_id = F.when(
            row_number % RARE_EMPLOYEE_INTERVAL == 0, employee_id
        ).otherwise(other_id)
    last_login = add_days(
        timestamp_literal(FIRST_LOGIN_DAY),
        rng.integer("login day", *LOGIN_DAY_OFFSET_RANGE),
    )
    start = rng.integer("notes start", *FIRST_LETTER_RANGE)
    notes = F.when(
        row_number % NOTES_INTERVAL == 0,
        alphabet_sequence(start, NOTES_LAST_LETTER + 1 - start),
    )
    return numbered.select(
        row_number.alias("log_id"),
        employee_id.alias("employee_id"),
        last_login.alias("last_login"),
        notes.alias("notes"),
    )


def generate_logins_like(log: DataFrame, count: int, seed: int) -> DataFrame:
    """Generate `count` logins matching the key skew, dates, null rates and note lengths of `log`.

    The note text is synthetic and is not copied from `log`.
    """
    observed = log.select(
        "employee_id",
        F.unix_date(F.col("last_login").cast("date")).alias("day"),
        F.length("notes").alias("note_length"),
    )
    return sample_from_marginals(observed, count, seed).select(
        F.col(ROW_NUMBER_COLUMN).alias("log_id"),
        "employee_id",
        add_days(timestamp_literal(EPOCH), F.col("day")).alias("last_login"),
        alphabet_sequence(F.lit(1), F.col("note_length")).alias("notes"),
    )


def build_login_database(
    namespace: Namespace,
    employee_count: int = 10_000,
    login_count: int = 3_000_000,
    seed: int = 1,
    load_time: datetime | None = None,
) -> LoginDatabase:
    """Drop and recreate the namespace, then populate its numbers, employee and login tables."""
    load_time = resolve_load_time(load_time)
    drop_login_database(namespace)
    namespace.create()
    series = numbers(namespace.spark, max(employee_count, login_count))
    stored_numbers = namespace.select_into("numbers", series).read()

    def take_numbers(count: int) -> DataFrame:
        return stored_numbers.where(F.col(ROW_NUMBER_COLUMN) <= count)

    employees = namespace.create_table(EMPLOYEES)
    log = namespace.create_table(EMPLOYEE_LOG)
    employees_df = generate_employees(take_numbers(employee_count), seed)
    employees.insert(
        employees_df, load_time=load_time, repeatable=True, order_by="employee_id"
    )
    logins_df = generate_logins(take_numbers(login_count), employee_count, seed)
    log.insert(logins_df, load_time=load_time, repeatable=True, order_by="log_id")
    return LoginDatabase(employees, log)


def drop_login_database(namespace: Namespace) -> None:
    """Drop the namespace if it exists."""
    namespace.drop()
