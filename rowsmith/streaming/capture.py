"""Capture a database's user calls from the trace, either in full or only the most recent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.limits import top_k_distinct
from rowsmith.plans.workload.events import is_user_call
from rowsmith.sources import folders
from rowsmith.sources.store import Transaction, Store, StoredTable
from rowsmith.streaming.jobs import StreamJob, with_trigger

_CALL_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, client_app_name string, database_id bigint, "
    "query_hash string, session_id bigint"
)
CAPTURED = StoredTable(
    "captured", f"{_CALL_SCHEMA}, parameter_text string, duration_us bigint"
)
BUFFER = StoredTable("buffer", _CALL_SCHEMA)


class EventCapture:
    """A named capture under `root`, which can be created, started, stopped, replaced and dropped.

    Spark's file sink writes each input row exactly once across restarts. A replaced capture
    reprocesses its source from the beginning into a new directory.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.path = f"{root}/{name}"

    def exists(self) -> bool:
        return bool(self._latest()[1])

    def state(self) -> str:
        """Return 'running' (in this session), 'stopped' or 'absent'."""
        return (
            "running" if self._running() else "stopped" if self.exists() else "absent"
        )

    def create(self, database: str) -> None:
        """Create the capture, stopping and replacing any existing one with the same name."""
        folder = folders.new_folder(self.spark, self.path, "events", create=True)
        self._redefine({"database": database, "folder": folder})

    def drop(self) -> None:
        """Stop the capture, if it exists, and release its definition, events and checkpoint."""
        if self.exists():
            self._redefine({})

    def start(
        self, trace_df: DataFrame, every: str | None = "3 seconds"
    ) -> StreamingQuery:
        """Start the capture, or resume it from its checkpoint."""
        definition = self._definition()
        calls_df = CAPTURED.conform(
            trace_df.where(is_user_call(definition["database"]))
        )
        writer = calls_df.writeStream.queryName(self.path).format("parquet")
        writer = writer.option(
            "checkpointLocation", f"{definition['folder']}/_checkpoint"
        )
        return with_trigger(writer, every).start(definition["folder"])

    def stop(self) -> None:
        """Stop the capture if it is running in this session."""
        for query in self._running():
            query.stop()

    def read(self) -> DataFrame:
        """Read the calls captured so far."""
        folder = folders.literal_path(self._definition()["folder"])
        return self.spark.read.schema(CAPTURED.schema).parquet(folder)

    def stored_events(self) -> DataFrame:
        """Read all events under this name, including any left by dropped or replaced captures."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.schema(CAPTURED.schema).parquet(folders.literal_path(self.path))

    def _running(self) -> list[StreamingQuery]:
        return [query for query in self.spark.streams.active if query.name == self.path]

    def _redefine(self, definition: dict) -> None:
        self.stop()
        version, previous_definition = self._latest()
        folders.publish_record(
            self.spark, f"{self.path}/definitions", version + 1, definition
        )
        if previous_definition:
            folders.release(self.spark, previous_definition["folder"])
            folders.discard(
                self.spark, folders.record_path(f"{self.path}/definitions", version)
            )

    def _latest(self) -> tuple[int, dict]:
        return folders.read_latest_record(self.spark, f"{self.path}/definitions")

    def _definition(self) -> dict:
        _, definition = self._latest()
        if not definition:
            raise LookupError(f"there is no capture at {self.path}")
        return definition


class RecentCalls(StreamJob):
    """A ring buffer of one database's latest user calls, by event time rather than arrival time."""

    output = BUFFER

    def __init__(self, store: Store, database: str, size: int = 100) -> None:
        super().__init__(store)
        self.database = database
        self.size = size

    def select(self, source_df: DataFrame) -> DataFrame:
        return BUFFER.conform(source_df.where(is_user_call(self.database)))

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        calls_df = txn.read(BUFFER).union(batch_df)
        txn.replace(
            BUFFER, top_k_distinct(calls_df, "ts", F.desc("event_id"), self.size)
        )
