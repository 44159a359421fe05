"""Utilities for the cluster's shared storage, built on the Hadoop FileSystem API.

This is the only module that deletes files, and it only deletes paths it created in this process.
"""

from __future__ import annotations

import json
import logging
import os
import re
from collections.abc import Container
from contextlib import closing
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

_own_paths: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, table: str | None = None
) -> DataFrame:
    """Read the Parquet files at or under `paths`, or return an empty DataFrame if given no paths.

    If `table` is a directory, it is used as the base path for partition discovery.
    """
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema)
    escaped_paths = map(literal_path, paths)
    if table and is_folder(spark, table):
        return restore_column_order(
            reader.option("basePath", table).parquet(*escaped_paths), schema
        )
    return reader.option("recursiveFileLookup", True).parquet(*escaped_paths)


def restore_column_order(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder columns to match `schema`, since scans return partition columns last."""
    columns = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return df if df.columns == columns else df.select(*columns)


def get_data_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the count and total bytes of Parquet files under `folder`, including unused files."""
    if not exists(spark, folder):
        return 0, 0
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    files_df = reader.format("binaryFile").load(literal_path(folder))
    return tuple(files_df.selectExpr("count(*)", "zeroifnull(sum(length))").first())


def new_folder(
    spark: SparkSession,
    parent: str,
    label: str,
    create: bool = False,
    until_exit: bool = False,
) -> str:
    """Return a unique directory path. Unless `create` is set, the first writer creates it.

    With `until_exit`, a created directory is deleted when the application ends.
    """
    fs, hadoop_path = _resolve(spark, f"{parent}/{label}-{uuid4().hex}")
    if create:
        fs.mkdirs(hadoop_path)
    if until_exit:
        fs.deleteOnExit(hadoop_path)
    folder = hadoop_path.toString()
    _own_paths.add(folder)
    return folder


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def find_outermost_ancestor(path: str, candidates: Container[str]) -> str | None:
    """Return the outermost candidate that is `path` or one of its ancestors, if any."""
    prefixes = accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}")
    return next((prefix for prefix in prefixes if prefix in candidates), None)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete `path` if it is at or under a path created by this process.

    Other paths are left untouched. Return whether the path is now absent.
    """
    fs, hadoop_path = _resolve(spark, path)
    if not find_outermost_ancestor(hadoop_path.toString(), _own_paths):
        return not fs.exists(hadoop_path)
    fs.delete(hadoop_path, True)
    _own_paths.discard(hadoop_path.toString())
    return True


def release(spark: SparkSession, path: str) -> None:
    """Delete unused data, or log a warning with its path if another run wrote it."""
    if not discard(spark, path):
        logger.warning(
            "%s is no longer used, and stays because this run did not write it", path
        )


def get_latest_record_number(spark: SparkSession, folder: str) -> int:
    """Return the latest published record number in `folder`, or 0 if there is none."""
    statuses = _list_records(spark, folder)
    return _parse_record_number(statuses[len(statuses) - 1]) if statuses else 0


def read_latest_record(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the latest published record's number and content, or `(0, {})` if there is none."""
    number = get_latest_record_number(spark, folder)
    return number, read_record(spark, folder, number) if number else {}


def read_record(spark: SparkSession, folder: str, number: int) -> dict:
    fs, hadoop_path = _resolve(spark, record_path(folder, number))
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def get_record_timestamps(spark: SparkSession, folder: str) -> dict[int, float]:
    """Map record numbers, in ascending order, to their publish times in Unix seconds."""
    return {
        _parse_record_number(status): status.getModificationTime() / 1e3
        for status in _list_records(spark, folder)
    }


def publish_record(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Atomically write a small JSON record, failing if its number already exists."""
    fs, hadoop_path = _resolve(spark, record_path(folder, number))
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), json.dumps(record).encode())
    try:
        # A POSIX rename would overwrite a concurrent write. A hard link fails, like an HDFS rename.
        if hadoop_path.toUri().getScheme() == "file":
            os.link(temp_path.toUri().getPath(), hadoop_path.toUri().getPath())
        elif not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(hadoop_path.toString())
    finally:
        fs.delete(temp_path, False)
    _own_paths.add(hadoop_path.toString())


def record_path(folder: str, number: int) -> str:
    """Return a record's path, zero-padded so that file names sort in numeric order."""
    return f"{folder}/{number:012d}.json"


def _list_records(spark: SparkSession, folder: str):
    fs, pattern = _resolve(spark, f"{literal_path(folder)}/*.json")
    return fs.globStatus(pattern) or []


def _parse_record_number(record) -> int:
    return int(record.getPath().getName().removesuffix(".json"))
