"""Run vectorised Python inside Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.llm.arrays import slice_by_size
from rowsmith.sources.definitions import quote_identifier
from rowsmith.sources.folders import write_bytes
from rowsmith.sources.scratch import scratch_root

# A task's working arrays are a few dozen times the size of its input chunk.
CHUNK_BYTES = 1 << 20
# For lightweight work done once per distinct word, where larger chunks reduce recomputation.
WORD_CHUNK_BYTES = 2 << 20
# Per-row overhead added to the content size, so that a chunk of empty rows is also bounded.
ROW_BYTES = 64

# Arrow or NumPy arrays of equal length, keyed by column name.
Columns = dict[str, object]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quote_identifier(name))


def apply_text_udf(
    func: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a string or binary column and `extra_cols`, returning a struct column.

    `func` receives Arrow arrays of about `chunk_bytes`, with null texts replaced by empty ones.
    A row is never split across chunks.
    """
    ship_library(SparkSession.active())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), "0", chunk_bytes
        ):
            yield _to_record_batch(func(*chunk.columns), arrow_schema).to_struct_array()

    content = F.coalesce(text.cast("binary"), F.lit(b""))
    inputs = [col.alias(str(index)) for index, col in enumerate([content, *extra_cols])]
    # Mark the UDF nondeterministic, or Spark would evaluate it for a filter and again for output.
    return F.arrow_udf(evaluate, schema).asNondeterministic()(F.struct(*inputs))


def select_id_and_fields(
    docs: DataFrame, id_column: str, struct_col: Column
) -> DataFrame:
    """Select the id column followed by the fields of a struct column."""
    nested_df = docs.select(column(id_column).alias("id"), struct_col.alias("result"))
    return nested_df.select(F.col("id").alias(id_column), "result.*")


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the output as a DataFrame."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` of a non-null string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[col_name]).to_numpy() + ROW_BYTES
        for row_slice in slice_by_size(sizes, chunk_bytes):
            yield batch[row_slice]
        # Otherwise Arrow's allocator would hold its peak memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they need not install it."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parents[1]
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        path = f"{scratch_root(spark)}/{package.name}-{uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
