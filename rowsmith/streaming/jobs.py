"""Base class for streaming jobs that maintain tables incrementally.

The feeds deliver duplicates and rows that are days late, yet each row must count exactly once. A
watermark would drop late rows, and without one Spark's state store would grow unbounded on the
executors. These streams therefore use no stateful operators and keep their state in Parquet
tables. Each micro-batch reads only the files that may contain its keys and commits atomically.
Reprocessing a batch after a restart or a lost checkpoint is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowsmith.sources.store import Transaction, Store, StoredTable


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger with interval `every`, or `availableNow` if it is unset."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint in a single store."""

    output: StoredTable
    memory: tuple[StoredTable, ...] = ()

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def select(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's filters and projection, which are pushed down to the file scan."""

    @abstractmethod
    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch of selected rows to the job's tables."""

    def read(self) -> DataFrame:
        """Read the current output. Safe to call while the stream is running."""
        return self.store.read(self.output)

    def start(
        self, source_df: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        writer = self.select(source_df).writeStream.foreachBatch(self._take_batch)
        writer = writer.option("checkpointLocation", f"{self.store.path}/checkpoint")
        return with_trigger(writer, every).start()

    def run(self, source_df: DataFrame, every: str | None = None) -> DataFrame:
        """Process available data, or run until stopped if `every` is set, and return the output."""
        self.start(source_df, every).awaitTermination()
        return self.read()

    def backfill(self, df: DataFrame) -> None:
        """Process a static DataFrame as a single micro-batch."""
        self._take_batch(self.select(df))

    def forget_before(self, min_id: int) -> None:
        """Drop parts with only IDs below `min_id` from the `memory` state tables, keeping results.

        Call this while the stream is stopped, and only once no lower ID can still be delivered or
        referenced.
        """
        with self.store.change() as txn:
            for table in self.memory:
                txn.drop_below(table, min_id)

    def _take_batch(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        with self.store.change() as txn:
            self.update(txn, batch_df)
