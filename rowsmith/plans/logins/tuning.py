"""Cost-benefit analysis of the login log's covering copy: selectivity, size and time saved."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from time import perf_counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.plans.logins.stored_log import LoginLog
from rowsmith.sources.folders import get_data_size
from rowsmith.sources.metering import measure_scan
from rowsmith.sources.store import Store

FIXED_WIDTH_BYTES = {"bigint": 8, "timestamp_ntz": 8, "double": 8, "int": 4, "date": 4}

BENCHMARK_SCHEMA = (
    "workload string, lookups bigint, access_path string, stored_files bigint, "
    "stored_bytes bigint, write_seconds double, files_read bigint, rows_read bigint, "
    "bytes_read bigint, seconds double, break_even_runs double"
)


def compute_lookup_sizes(log: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Count the logins and non-null notes for each employee in `employee_ids` in one pass."""
    counts = log.groupBy("employee_id").agg(
        F.count("*").alias("rows_returned"), F.count("notes").alias("noted_rows")
    )
    lookup_sizes = employee_ids.select("employee_id").join(
        counts, "employee_id", "left"
    )
    return lookup_sizes.fillna(0, ["rows_returned", "noted_rows"])


def compute_filter_selectivity(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the count and share of logins for each employee and each permission level."""
    per_employee = log.groupBy("employee_id").count()
    per_level = (
        per_employee.join(employees, "employee_id", "left")
        .groupBy("permission_level")
        .sum("count")
    )
    profile = per_employee.select(F.lit("employee_id"), "*").union(
        per_level.select(F.lit("permission_level"), "*")
    )
    total_logins = log.agg(F.count("*")).scalar()
    return profile.toDF("filter_column", "filter_value", "row_count").withColumn(
        "share", F.col("row_count") / total_logins
    )


def compute_column_sizes(df: DataFrame, covered_columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, uncompressed size and share of total bytes."""
    sizes = []
    for name, data_type in df.dtypes:
        if data_type in FIXED_WIDTH_BYTES:
            raw_bytes = F.count(name) * FIXED_WIDTH_BYTES[data_type]
        else:
            raw_bytes = F.zeroifnull(F.sum(F.octet_length(F.col(name).cast("string"))))
        sizes.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("filled_rows"),
                raw_bytes.alias("raw_bytes"),
                F.lit(name in covered_columns).alias("in_copy"),
            )
        )
    total_bytes = F.expr(
        "aggregate(sizes.raw_bytes, 0L, (total, bytes) -> total + bytes)"
    )
    return (
        df.agg(F.array(*sizes).alias("sizes"))
        .select(F.inline("sizes"), total_bytes.alias("all_bytes"))
        .withColumn("share", F.try_divide("raw_bytes", "all_bytes"))
        .drop("all_bytes")
    )


def benchmark_covering_copy(
    logins: DataFrame, employee_ids: DataFrame, employee_id: int
) -> DataFrame:
    """Store `logins` and benchmark two workloads against the base table and a covering copy.

    The workloads are a single-employee lookup and a batch lookup of all `employee_ids` in one
    job. File, row, byte and time metrics are measured during execution and include reading the
    id list. `break_even_runs` is the number of runs needed to offset the copy's write time, or
    null if the copy is no faster.
    """
    spark = logins.sparkSession
    log = LoginLog(Store(spark))
    base_write_cost = _measure_write_cost(log.store, partial(log.load, logins))
    copy_write_cost = _measure_write_cost(log.store, log.create_covering_copy)
    workloads = {
        ("whole_list", employee_ids.count()): partial(log.lookup_many, employee_ids),
        ("one_employee", 1): partial(log.lookup, employee_id),
    }
    rows = []
    for workload, run_lookup in workloads.items():
        base_metrics = measure_scan(spark, partial(run_lookup, force_base=True))
        copy_metrics = measure_scan(spark, run_lookup)
        seconds_saved = base_metrics.seconds - copy_metrics.seconds
        break_even_runs = (
            copy_write_cost[-1] / seconds_saved if seconds_saved > 0 else None
        )
        rows.append((*workload, "base", *base_write_cost, *base_metrics, None))
        rows.append(
            (*workload, "covering", *copy_write_cost, *copy_metrics, break_even_runs)
        )
    return spark.createDataFrame(rows, BENCHMARK_SCHEMA)


def _measure_write_cost(
    store: Store, write: Callable[[], None]
) -> tuple[int, int, float]:
    """Run `write` and return the files added, bytes added and elapsed seconds."""
    files_before, bytes_before = get_data_size(store.spark, store.path)
    start_time = perf_counter()
    write()
    elapsed_seconds = perf_counter() - start_time
    files_after, bytes_after = get_data_size(store.spark, store.path)
    return files_after - files_before, bytes_after - bytes_before, elapsed_seconds
