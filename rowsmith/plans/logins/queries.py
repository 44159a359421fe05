"""Login jobs, exposed as named queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.hashing import checksum
from rowsmith.functions.times import epoch_micros, from_epoch_micros
from rowsmith.operators.loading import conform_to_schema
from rowsmith.operators.numbering import add_ordered_row_numbers, numbers
from rowsmith.operators.quantiles import equal_depth_histogram
from rowsmith.operators.sampling import stratified_sample
from rowsmith.plans.defaults import LOAD_TIME, LOOKUP_EMPLOYEE_ID, SEED
from rowsmith.plans.logins import activity, build, forecast, reports, tuning
from rowsmith.plans.logins.stored_log import LoginLog
from rowsmith.plans.logins.tables import EMPLOYEE_LOG, EMPLOYEES, LOGIN_CONTENT_COLUMNS
from rowsmith.sources.catalog import scratch_namespace
from rowsmith.sources.inputs import input_path, read_input, read_inputs
from rowsmith.sources.store import Store


def _get_or_clone_log(spark: SparkSession, sf_dir: str, store: str | None) -> LoginLog:
    """Return the log in `store`, creating it as a shallow clone of the input on first use."""
    log = LoginLog(Store(spark, store))
    if log.store.is_new():
        log.adopt(input_path(sf_dir, "employee_log"))
    return log


def _get_or_create_sorted_log(
    spark: SparkSession, sf_dir: str, store: str | None
) -> LoginLog:
    """Return the log in `store`, loading it from the input in key order on first use."""
    log = LoginLog(Store(spark, store))
    if log.store.is_new():
        log.load(read_input(spark, sf_dir, "employee_log"))
    return log


def number_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a numbers table with one row per login, starting at 1."""
    return numbers(spark, read_input(spark, sf_dir, "employee_log").count())


def gen_employees(
    spark: SparkSession, sf_dir: str, seed: int = SEED, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Generate as many synthetic employees as the input has, with few administrators."""
    count = read_input(spark, sf_dir, "employees").count()
    generated = build.generate_employees(numbers(spark, count), seed)
    return conform_to_schema(generated, EMPLOYEES, load_time)


def gen_login_log(
    spark: SparkSession, sf_dir: str, seed: int = SEED, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Generate a synthetic log of the input's size, with one rare employee and sparse notes."""
    log, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    generated = build.generate_logins(
        numbers(spark, log.count()), employees.count(), seed
    )
    return conform_to_schema(generated, EMPLOYEE_LOG, load_time)


def gen_lookalike_login_log(
    spark: SparkSession, sf_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic log matching the input's key skew, date distribution and null rates."""
    log = read_input(spark, sf_dir, "employee_log")
    return build.generate_logins_like(log, log.count(), seed)


def login_database_build(
    spark: SparkSession, sf_dir: str, seed: int = SEED, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build a login database of the input's size with constraints enforced, and return its log."""
    log, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    with scratch_namespace(spark, "logins") as namespace:
        # With no employees, every login would violate the foreign key constraint.
        employee_count = employees.count()
        row_counts = employee_count, log.count() if employee_count else 0
        return build.build_login_database(
            namespace, *row_counts, seed, load_time
        ).log.read()


def login_report(
    spark: SparkSession, sf_dir: str, levels: Sequence[int] = (1, 20)
) -> DataFrame:
    """Return the logins at the given permission levels, ordered by login time and name.

    The defaults are one rare and one common level.
    """
    log, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    return reports.get_logins_at_levels(log, employees, levels)


def point_lookup(
    spark: SparkSession, sf_dir: str, employee_id: int = LOOKUP_EMPLOYEE_ID
) -> DataFrame:
    """Return one employee's login times and notes, read directly from the log."""
    return reports.get_logins_for_employee(
        read_input(spark, sf_dir, "employee_log"), employee_id
    )


def bulk_login_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up all employees' logins with a single join instead of one query per employee."""
    return reports.get_logins_for_employees(
        *read_inputs(spark, sf_dir, "employee_log", "employees")
    )


def employee_range_lookup(
    spark: SparkSession, sf_dir: str, above: int = 0, up_to: int = 100, limit: int = 100
) -> DataFrame:
    """Return up to `limit` user names for a range of employee ids."""
    return reports.get_employees_in_range(
        read_input(spark, sf_dir, "employees"), above, up_to, limit
    )


def latest_day_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logins on the most recent login date."""
    return reports.get_last_day_logins(read_input(spark, sf_dir, "employee_log"))


def earliest_logins_top_n(
    spark: SparkSession, sf_dir: str, percent: int = 10
) -> DataFrame:
    """Return the given percentage of logins that are oldest, e.g. for archiving."""
    return reports.get_oldest_logins(
        read_input(spark, sf_dir, "employee_log"), Fraction(percent, 100)
    )


def latest_login_per_employee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's most recent login with its notes."""
    return reports.get_latest_logins(
        *read_inputs(spark, sf_dir, "employee_log", "employees")
    )


def dormant_admin_accounts(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = datetime(2024, 1, 1),
    idle_days: int = 90,
) -> DataFrame:
    """Return the administrators who have not logged in for `idle_days` days."""
    log, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    return reports.find_dormant_admins(log, employees, as_of, timedelta(days=idle_days))


def noted_logins_select_into(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a table of the logins that have notes, inferring its schema from the query."""
    logins_with_notes = reports.noted_logins(read_input(spark, sf_dir, "employee_log"))
    with scratch_namespace(spark, "logins") as namespace:
        return namespace.select_into("noted_logins", logins_with_notes).read()


def login_date_rebase(
    spark: SparkSession, sf_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Shift the login history by whole days so that it ends on the load date."""
    return reports.rebase_logins(read_input(spark, sf_dir, "employee_log"), load_time)


def row_number_ordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers to logins in chronological order, starting at 1."""
    log = read_input(spark, sf_dir, "employee_log").select("log_id", "last_login")
    return add_ordered_row_numbers(log, ["last_login", "log_id"], "row_no")


def row_checksum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 32-bit checksum of each login's content to detect changes and duplicates."""
    log = read_input(spark, sf_dir, "employee_log")
    return log.select("log_id", checksum(*LOGIN_CONTENT_COLUMNS).alias("checksum"))


def login_log_checked_append(
    spark: SparkSession,
    sf_dir: str,
    load_time: datetime = LOAD_TIME,
    store: str | None = None,
) -> DataFrame:
    """Append the feed's valid new logins to a copy of the log, and return the appended rows."""
    log = _get_or_clone_log(spark, sf_dir, store)
    return log.append(*read_inputs(spark, sf_dir, "login_feed", "employees"), load_time)


def login_log_merge(
    spark: SparkSession,
    sf_dir: str,
    load_time: datetime = LOAD_TIME,
    store: str | None = None,
) -> DataFrame:
    """Upsert the feed's valid changes into a copy of the log, and return the full merged log."""
    log = _get_or_clone_log(spark, sf_dir, store)
    log.merge(*read_inputs(spark, sf_dir, "login_feed", "employees"), load_time)
    return log.read()


def clustered_layout(
    spark: SparkSession, sf_dir: str, num_keys: int = 1_000, store: str | None = None
) -> DataFrame:
    """Store the log clustered by key, and read back the range of the latest `num_keys` keys."""
    log = _get_or_create_sorted_log(spark, sf_dir, store)
    last_log_id = log.last_log_id()
    return log.key_range(last_log_id - num_keys, last_log_id)


def login_lookup_tuning(
    spark: SparkSession,
    sf_dir: str,
    employee_id: int = LOOKUP_EMPLOYEE_ID,
    store: str | None = None,
) -> DataFrame:
    """Create a covering copy of the log, and look up one employee through both access paths."""
    log = _get_or_create_sorted_log(spark, sf_dir, store)
    log.create_covering_copy()
    log.verify(employee_id)
    base_result = log.lookup(employee_id, force_base=True).select(
        F.lit("base").alias("access_path"), "*"
    )
    return base_result.union(log.lookup(employee_id).select(F.lit("covering"), "*"))


def covering_layout_refresh(
    spark: SparkSession,
    sf_dir: str,
    load_time: datetime = LOAD_TIME,
    store: str | None = None,
) -> DataFrame:
    """Upsert the feed into the log and its covering copy, and return the copy.

    The employee foreign key and notes length checks are skipped.
    """
    log = _get_or_create_sorted_log(spark, sf_dir, store)
    if not log.has_covering_copy():
        log.create_covering_copy()
    feed = read_input(spark, sf_dir, "login_feed")
    log.merge(feed, employees=None, load_time=load_time, max_notes_length=None)
    log.verify()
    return log.covering_copy()


def covering_layout_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the size of each column in a covering copy of the log."""
    return tuning.compute_column_sizes(
        read_input(spark, sf_dir, "employee_log"), LOGIN_CONTENT_COLUMNS
    )


def layout_scan_savings(
    spark: SparkSession, sf_dir: str, employee_id: int = LOOKUP_EMPLOYEE_ID
) -> DataFrame:
    """Measure lookup cost in files, rows, bytes and time, with and without a covering copy."""
    logins, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    return tuning.benchmark_covering_copy(logins, employees, employee_id)


def parameter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the login lookup's result size for every employee."""
    return tuning.compute_lookup_sizes(
        *read_inputs(spark, sf_dir, "employee_log", "employees")
    )


def selectivity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the logins matched by filtering on each employee and each permission level."""
    return tuning.compute_filter_selectivity(
        *read_inputs(spark, sf_dir, "employee_log", "employees")
    )


def stratified_parameter_sample(
    spark: SparkSession, sf_dir: str, percent: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample employees, stratified by permission level, to use as load test parameters."""
    employees = read_input(spark, sf_dir, "employees").select(
        "employee_id", "permission_level"
    )
    fraction = Fraction(percent, 100)
    return stratified_sample(
        employees, ["permission_level"], "employee_id", fraction, seed
    )


def approx_login_histogram(
    spark: SparkSession, sf_dir: str, num_buckets: int = 100
) -> DataFrame:
    """Build an approximate equal-depth histogram of login times."""
    log = read_input(spark, sf_dir, "employee_log")
    login_times = log.select(epoch_micros(F.col("last_login")).alias("micros"))
    histogram = equal_depth_histogram(login_times, "micros", num_buckets)
    return histogram.withColumn("upper_bound", from_epoch_micros(F.col("upper_bound")))


def rolling_active_employees(
    spark: SparkSession, sf_dir: str, days: int = 30
) -> DataFrame:
    """Count daily logins, and distinct active employees per day and over the trailing `days`."""
    return activity.compute_rolling_activity(
        read_input(spark, sf_dir, "employee_log"), days
    )


def approx_active_employees(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate active employees per day, month and year from persisted daily sketches."""
    sketches = activity.ActivitySketches(Store(spark, store))
    sketches.summarise(read_input(spark, sf_dir, "employee_log"))
    return sketches.estimates()


def login_volume_forecast(
    spark: SparkSession, sf_dir: str, horizon_days: int = 28, trend: bool = False
) -> DataFrame:
    """Backtest the daily login forecast per level against actuals for the last `horizon_days`."""
    log, employees = read_inputs(spark, sf_dir, "employee_log", "employees")
    return forecast.forecast_logins(
        log, employees, horizon_days, hold_out=True, trend=trend
    )
