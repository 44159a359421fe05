"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.sources import folders
from rowsmith.sources.inputs import SCHEMAS

CROSS_JOIN_ALLOWLIST = {"sales_coverage_grid"}


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(result))


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a 1e-9 tolerance."""
    actual_table = actual.toArrow()
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual_table.num_rows == expected.num_rows

    def get_sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value, dtype in zip(row, actual_table.schema.types)
            if dtype != pa.float64()
        ]

    for left, right in zip(
        *(
            sorted(collect_tuples(table), key=get_sort_key)
            for table in (actual_table, expected)
        )
    ):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(
    seen_as: type[Exception] = InterruptedError,
) -> Iterator[None]:
    """Inject a failure between writing files and committing, and expect `seen_as` to be raised."""
    with patch("rowsmith.sources.folders.publish_record", side_effect=InterruptedError):
        with pytest.raises(seen_as):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame, query_name: str = "") -> None:
    """Assert that the plan has no unexpected cross joins, Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert query_name in CROSS_JOIN_ALLOWLIST or not re.search(
        r"CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"EvalPython|InPandas|InArrow", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^, ]+ (ASC|DESC))", plan
    )


@contextmanager
def checked_writes() -> Iterator[None]:
    """Run `assert_scalable_plan` on every DataFrame written to Parquet within the block."""

    def with_plan_check(write):
        return lambda writer, *args: assert_scalable_plan(writer._df) or write(
            writer, *args
        )

    methods = {
        name: with_plan_check(getattr(DataFrameWriter, name))
        for name in ("parquet", "insertInto")
    }
    with patch.multiple(DataFrameWriter, **methods):
        yield


@contextmanager
def opened_paths() -> Iterator[set[str]]:
    """Record the Parquet paths read by stores that are opened within the block."""
    paths, original_read = set(), folders.read_parquet

    def read_spy(spark, schema, *part_paths, **options):
        paths.update(part_paths)
        return original_read(spark, schema, *part_paths, **options)

    with patch.object(folders, "read_parquet", read_spy):
        yield paths
