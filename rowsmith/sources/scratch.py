"""Scratch space for intermediate tables, in the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.folders import discard, new_folder, read_parquet

_scratch_roots: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on storage that all executors share"
    )


def scratch_root(spark: SparkSession) -> str:
    """Return this application's root scratch directory, which is deleted on exit."""
    shared_dir = shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = new_folder(
            spark, shared_dir, "rowsmith", create=True, until_exit=True
        )
    return _scratch_roots[cache_key]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch directory that lasts until the application exits."""
    return new_folder(spark, scratch_root(spark), label)


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet and return a DataFrame that reads it back.

    This truncates lineage, and the result survives executor loss. Parquet also allows column
    pruning and gives the planner an accurate size when it chooses a join strategy.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "snapshot"))


@contextmanager
def temporary_snapshot(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Yield a snapshot that is deleted when the block exits, for long-running applications.

    Micro-batches of a stateful stream use a session with adaptive query execution (AQE) disabled.
    Pass another session as `reader` to read the snapshot with AQE.
    """
    folder = scratch_folder(rows.sparkSession, "snapshot")
    try:
        yield _write_and_read_back(rows, folder, reader)
    finally:
        discard(rows.sparkSession, folder)


def snapshot_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Snapshot and count `rows` in one pass. If `condition` is given, count only matching rows."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    snapshot_df = snapshot(rows.observe(observation, count_expr.alias("rows")))
    return snapshot_df, observation.get["rows"]


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(folder)
    return read_parquet(reader or rows.sparkSession, rows.schema, folder)
