"""Streaming jobs for the login feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.joins import prefilter_join_keys
from rowsmith.operators.slicing import choose_task_count
from rowsmith.plans.logins.feed import (
    ACCEPTED,
    VALIDATED_SCHEMA,
    is_accepted,
    validate_changes,
    latest_change,
)
from rowsmith.sources.inputs import SCHEMAS
from rowsmith.sources.layouts import Clustered, Monthly, Unsorted
from rowsmith.sources.scratch import temporary_snapshot
from rowsmith.sources.store import Transaction, Store, StoredTable
from rowsmith.streaming.jobs import StreamJob

ACCEPTED_CHANGES = StoredTable("accepted", SCHEMAS["login_feed"], Unsorted("change_id"))
QUARANTINE = StoredTable("quarantine", VALIDATED_SCHEMA, Unsorted("change_id"))
LOG_IDS = StoredTable("log_ids", "log_id bigint", Clustered("log_id"))
SEEN_UPDATES = StoredTable("seen_updates", SCHEMAS["login_feed"], Unsorted("change_id"))
CURRENT_ROWS = StoredTable(
    "current_rows",
    "log_id bigint, change_id bigint, employee_id bigint, last_login timestamp_ntz, notes string, "
    "changed_at timestamp_ntz, versions bigint",
    Clustered("log_id"),
)
RECENT_UPDATES = StoredTable("recent_winners", CURRENT_ROWS.schema)
SEEN_LOGINS = StoredTable(
    "seen_logins",
    "change_id bigint, employee_id bigint, last_login timestamp_ntz",
    Unsorted("change_id"),
)
LOGIN_RATES = StoredTable(
    "login_rates",
    "window_start timestamp_ntz, permission_level int, logins bigint",
    Monthly("window_start"),
)


class FeedValidation(StreamJob):
    """Routes each change exactly once to the accepted table, or to quarantine with its verdict.

    Log IDs are stored once in a clustered table, so each batch reads only the files that may
    contain the IDs it references.
    """

    output = ACCEPTED_CHANGES

    def __init__(self, store: Store, log_df: DataFrame, employees: DataFrame) -> None:
        super().__init__(store)
        self.employees = employees
        if not store.current().has(LOG_IDS):
            self.store_log_ids(log_df)

    def store_log_ids(self, log_df: DataFrame) -> None:
        """Replace the log IDs used to validate updates. Call this while the stream is stopped."""
        with self.store.change() as txn:
            txn.replace(
                LOG_IDS, log_df, tasks=choose_task_count(txn.spark, log_df.count())
            )

    def select(self, source_df: DataFrame) -> DataFrame:
        return ACCEPTED_CHANGES.conform(source_df)

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        new_changes_df = txn.unseen(
            ACCEPTED_CHANGES, txn.unseen(QUARANTINE, batch_df, distinct=True)
        )
        log_ids_df = prefilter_join_keys(
            txn.read_near(LOG_IDS, batch_df), batch_df, "log_id"
        )
        with temporary_snapshot(
            validate_changes(new_changes_df, log_ids_df, self.employees)
        ) as validated_df:
            txn.append(ACCEPTED_CHANGES, validated_df.where(is_accepted()))
            txn.append(QUARANTINE, validated_df.where(~is_accepted()))

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)

    def verdicts(self) -> DataFrame:
        """Return all accepted and quarantined changes with their verdicts."""
        version = self.store.current()
        accepted_df = version.read(ACCEPTED_CHANGES).withColumn(
            "verdict", F.lit(ACCEPTED)
        )
        return accepted_df.union(version.read(QUARANTINE))


class CurrentLoginRows(StreamJob):
    """Maintains the latest version of each updated log row using merge-on-read.

    Updates are spread across the whole table, so each batch only appends its latest change per
    `log_id`, and `compact` merges these into the base table. An older change that arrives late
    only increments `versions`.
    """

    output = CURRENT_ROWS
    memory = (SEEN_UPDATES,)

    def select(self, source_df: DataFrame) -> DataFrame:
        return SEEN_UPDATES.conform(source_df.where(F.isnotnull("log_id")))

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = txn.admit(SEEN_UPDATES, batch_df).withColumn("versions", F.lit(1))
        txn.append(RECENT_UPDATES, self._combine(updates_df))

    def read(self) -> DataFrame:
        version = self.store.current()
        row_versions_df = version.read(CURRENT_ROWS).union(version.read(RECENT_UPDATES))
        return CURRENT_ROWS.conform(self._combine(row_versions_df))

    def compact(self) -> None:
        """Merge recent updates into the affected files. Call this while the stream is stopped."""
        with self.store.change() as txn:
            txn.fold(CURRENT_ROWS, txn.read(RECENT_UPDATES), self._combine)
            txn.drop(RECENT_UPDATES)

    @staticmethod
    def _combine(row_versions_df: DataFrame) -> DataFrame:
        latest_df = row_versions_df.groupBy("log_id").agg(
            latest_change(), F.sum("versions").alias("versions")
        )
        return latest_df.select("log_id", "winner.*", "versions")


class LoginRates(StreamJob):
    """Counts new logins per permission level in sliding windows, including late arrivals."""

    output = LOGIN_RATES
    memory = (SEEN_LOGINS,)

    def __init__(
        self,
        store: Store,
        employees: DataFrame,
        window: str = "60 minutes",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(store)
        self.levels = employees.select("employee_id", "permission_level")
        self.window = window
        self.slide = slide

    def select(self, source_df: DataFrame) -> DataFrame:
        return SEEN_LOGINS.conform(
            source_df.where(F.isnull("log_id") & F.isnotnull("last_login"))
        )

    def update(self, txn: Transaction, batch_df: DataFrame) -> None:
        logins_df = (
            txn.admit(SEEN_LOGINS, batch_df)
            .join(self.levels, "employee_id", "left")
            .select(
                F.window("last_login", self.window, self.slide)["start"].alias(
                    "window_start"
                ),
                "permission_level",
                F.lit(1).alias("logins"),
            )
        )
        txn.fold(LOGIN_RATES, logins_df, self._combine)

    @staticmethod
    def _combine(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start", "permission_level").agg(
            F.sum("logins").alias("logins")
        )
