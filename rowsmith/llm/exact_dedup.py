"""Streaming exact deduplication of an append-only Parquet table, using only built-in functions.

Each new text is hashed once and recorded in a narrow ledger table. A stateful query over the ledger
keeps one RocksDB entry per digest: the number of copies, the row to retain, and the locator of the
first text. There is no watermark, so state never expires. When a digest repeats, the texts are
fetched by locator and compared in full, so a hash collision can never merge different texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowsmith.llm.locators import (
    AppendOnlyParquetTable,
    pack_locators,
    exclude_by_locators,
    filter_by_locators,
)
from rowsmith.operators.joins import join_aggregate
from rowsmith.sources.inputs import BATCH_BYTES, stream_parquet
from rowsmith.sources.scratch import snapshot, temporary_snapshot
from rowsmith.sources.store import Store, StoredTable

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one bounded cache across all state partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Micro-batches are large and infrequent, so unload state from the executors between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # RocksDB would otherwise preallocate megabytes of disk for every partition, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalise_text(text: Column) -> Column:
    """Return the deduplication key: UTF-8 bytes with A-Z lowercased. Null is treated as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # `lower` is several times faster than `translate` and equivalent for ASCII text.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    return lowered.otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)).cast(
        "binary"
    )


class ExactDeduplicator:
    """Finds exact duplicates in a table, persisting all state needed to resume under `store`.

    State is keyed by the first `digest_bytes` bytes of each text's SHA-256. A shorter prefix
    reduces state size and causes more collisions, but never changes the result.
    """

    def __init__(
        self,
        table: AppendOnlyParquetTable,
        store: Store,
        digest_bytes: int = 32,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        self.spark = store.spark
        self.table = table
        self.store = store
        self._id_column = id_column
        self._text_column = text_column
        self._digest = F.substring("sha256", 1, digest_bytes).alias("digest")
        self._ledger = f"{store.path}/ledger"
        self._ledger_schema = self._texts(table.read(self.spark)).drop("text").schema
        id_type = self._ledger_schema["id"].dataType.simpleString()
        self._hits = StoredTable(
            "hits",
            "digest binary, copies bigint, collided boolean, "
            f"keeper struct<id: {id_type}, file: string, row: bigint>",
        )

    def ingest(self, batch_bytes: int = BATCH_BYTES) -> ExactDeduplicator:
        """Ingest files added since the last run, resuming from the checkpoint if interrupted."""
        digests = self._texts(self.table.stream(self.spark, batch_bytes)).drop("text")
        self._run(
            "digests",
            digests.writeStream.format("parquet").option("path", self._ledger),
        )
        session = _clone_session(self.spark, STATE_STORE_CONF)
        ledger_stream = stream_parquet(
            session, self._ledger, self._ledger_schema, batch_bytes
        )
        state = (
            ledger_stream.withColumn("arrived", F.current_timestamp())
            .groupBy(self._digest)
            .agg(
                *_dedup_aggregates(),
                F.min(F.struct("arrived", "file", "row")).alias("first"),
            )
        )
        updates = (
            state.where("copies > 1")
            .select("digest", "copies", "keeper", "first.file", "first.row")
            .unionByName(
                ledger_stream.select(self._digest, "file", "row"),
                allowMissingColumns=True,
            )
        )
        self._run(
            "state",
            updates.writeStream.outputMode("update").foreachBatch(self._verify_hits),
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every ingested row, including dropped duplicates.

        The output has the id column, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
        normalised text), `file` and `row`. Each group of equal texts keeps exactly one row: the
        one with the largest id. Null ids sort first, and ties go to the row stored last. Null and
        empty texts compare equal. Other columns are ignored, and empty input returns no rows.
        """
        ledger = self.spark.read.schema(self._ledger_schema).parquet(self._ledger)
        hits = self.store.read(self._hits)
        # These three values never decrease, so taking the max makes batch replays idempotent.
        max_aggregates = [
            F.max(name).alias(name) for name in ("copies", "keeper", "collided")
        ]
        groups = hits.groupBy("digest").agg(*max_aggregates)
        rows = join_aggregate(
            ledger.select("*", self._digest), groups, ["digest"], "left"
        )
        if not hits.where("collided").isEmpty():
            regrouped = self._group_by_bytes(rows.where("collided"))
            rows = (
                rows.where("collided IS NOT TRUE")
                .select(regrouped.columns)
                .union(regrouped)
            )
        kept_row = F.coalesce("keeper", _dedup_rank())
        return rows.select(
            F.col("id").alias(self._id_column),
            kept_row["id"].alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            kept_row.eqNullSafe(_dedup_rank()).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "file",
            "row",
        )

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.store.path}/checkpoints/{name}"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def _texts(self, records: DataFrame) -> DataFrame:
        doc_id = F.col("record")[self._id_column]
        text = F.col("record")[self._text_column]
        rows = records.select(
            doc_id.alias("id"), "file", "row", normalise_text(text).alias("text")
        )
        return rows.withColumn("sha256", F.unhex(F.sha2("text", 256)))

    def _fetch(self, packed_locators: DataFrame) -> DataFrame:
        required_columns = (self._id_column, self._text_column)
        record = F.struct(
            *(F.col("record")[name].alias(name) for name in required_columns)
        )
        records = self.table.read(self.spark).withColumn("record", record)
        return self._texts(filter_by_locators(records, packed_locators))

    def _verify_hits(self, batch: DataFrame, batch_id: int) -> None:
        """Check each repeated digest for collisions across the batch's texts and its first text.

        Partial aggregation merges equal texts before the shuffle, so a task sends each only once.
        """
        with temporary_snapshot(batch, self.spark) as rows:
            hits = rows.where("copies IS NOT NULL")
            with temporary_snapshot(
                pack_locators(rows.join(hits, "digest", "semi"))
            ) as packed_locators:
                texts_by_digest = self._fetch(packed_locators).groupBy(self._digest)
                collision_flags = texts_by_digest.agg(
                    (F.count_distinct("text") > 1).alias("collided")
                )
                with self.store.change() as change:
                    change.append(self._hits, hits.join(collision_flags, "digest"))

    def _group_by_bytes(self, locators: DataFrame) -> DataFrame:
        texts = self._fetch(snapshot(pack_locators(locators)))
        groups = texts.groupBy("text").agg(*_dedup_aggregates())
        return join_aggregate(texts, groups, ["text"]).drop("text")


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that `ExactDeduplicator.verdicts` marks as kept, with all their columns."""
    spark = docs.sparkSession
    table = AppendOnlyParquetTable.holding(docs)
    deduplicator = ExactDeduplicator(
        table, Store(spark), id_column=id_column, text_column=text_column
    )
    return exclude_by_locators(
        table.read(spark), deduplicator.ingest().verdicts().where("NOT kept")
    )


def _dedup_rank() -> Column:
    return F.struct("id", "file", "row")


def _dedup_aggregates() -> list[Column]:
    return [F.count("*").alias("copies"), F.max(_dedup_rank()).alias("keeper")]


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides, keeping them isolated from other jobs."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if key in overrides or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
