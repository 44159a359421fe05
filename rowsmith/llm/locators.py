"""Row locators: (`file`, `row`) pairs that identify stored rows independently of their ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.functions.bitmaps import WORD_BITS, bitmap_word_base, bitmap_word_mask
from rowsmith.llm.batches import column
from rowsmith.sources.folders import literal_path
from rowsmith.sources.inputs import BATCH_BYTES, stream_parquet
from rowsmith.sources.scratch import scratch_folder, snapshot

# Maximum number of file paths to push down to a scan for file pruning.
MAX_NAMED_FILES = 1_000


@dataclass(frozen=True)
class AppendOnlyParquetTable:
    """A Parquet file, or an append-only directory of immutable Parquet files."""

    path: str
    schema: StructType | str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> AppendOnlyParquetTable:
        return cls(path, spark.read.parquet(literal_path(path)).schema)

    @classmethod
    def holding(cls, df: DataFrame) -> AppendOnlyParquetTable:
        """Return the source table if `df` is a plain Parquet scan, else a copy in scratch space."""
        path = _get_parquet_scan_path(df)
        if path and literal_path(path) == path:
            return cls(path, df.schema)
        scratch_table = cls(scratch_folder(df.sparkSession, "table"), df.schema)
        df.write.parquet(scratch_table.path)
        return scratch_table

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each row as its `file` path, `row` index and a `record` struct of its columns."""
        return _with_locators(self._scan(spark))

    def stream(self, spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream files as they arrive, with the same schema as `read`."""
        return _with_locators(
            stream_parquet(spark, self.path, self.schema, batch_bytes)
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(literal_path(self.path))


def pack_locators(locators: DataFrame) -> DataFrame:
    """Pack locators into 64-row bitmaps, which Spark can often broadcast instead of shuffling."""
    grouped = locators.groupBy("file", bitmap_word_base("row").alias("base"))
    return grouped.agg(bitmap_word_mask("row").alias("mask"))


def filter_by_locators(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows of `df` whose locators are set in the packed `bitmaps`."""
    files = bitmaps.select("file").distinct().limit(MAX_NAMED_FILES + 1).collect()
    if len(files) <= MAX_NAMED_FILES:
        df = df.where(F.col("file").isin([file for (file,) in files]))
    return _flag_locator_matches(df, bitmaps, "inner").where("marked").drop("marked")


def exclude_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Return the rows of `df` that match no locator, with the table's original columns."""
    flagged = _flag_locator_matches(df, snapshot(pack_locators(locators)), "left")
    return flagged.where("marked IS NOT TRUE").select("record.*")


def _flag_locator_matches(df: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    joined = df.withColumn("base", bitmap_word_base("row")).join(
        bitmaps, ["file", "base"], how
    )
    is_set = F.getbit("mask", (F.col("row") % WORD_BITS).cast("int")) == 1
    return joined.select(*df.columns, is_set.alias("marked"))


def _get_parquet_scan_path(df: DataFrame) -> str | None:
    """Return the path if `df` is a plain `spark.read.parquet(path)`, else None."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    options = plan.relation().options()
    return (
        options.apply("path")
        if options.size() == 1 and options.contains("path")
        else None
    )


def _with_locators(scan: DataFrame) -> DataFrame:
    metadata = scan.metadataColumn("_metadata")
    return scan.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
        F.struct(*map(column, scan.columns)).alias("record"),
    )
