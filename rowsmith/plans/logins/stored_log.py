"""The stored login log, clustered by key, with change feed merges and lookups by employee."""

from __future__ import annotations

from datetime import datetime
from operator import index

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import resolve_load_time
from rowsmith.operators.bags import multisets_equal
from rowsmith.operators.joins import prefilter_join_keys
from rowsmith.operators.loading import assign_identity, conform_to_schema
from rowsmith.operators.numbering import add_ordered_row_numbers
from rowsmith.operators.slicing import choose_task_count
from rowsmith.plans.logins.feed import (
    VALIDATED_SCHEMA,
    is_accepted,
    validate_changes,
    latest_change,
)
from rowsmith.plans.logins.reports import (
    get_logins_for_employee,
    get_logins_for_employees,
)
from rowsmith.plans.logins.tables import (
    EMPLOYEE_LOG,
    LOGIN_CONTENT_COLUMNS,
    MAX_NOTES_LENGTH,
)
from rowsmith.sources.covering import CoveringCopy
from rowsmith.sources.layouts import Clustered, Unsorted
from rowsmith.sources.scratch import snapshot
from rowsmith.sources.store import Transaction, Store, StoredTable, Version

BASE = StoredTable("base", EMPLOYEE_LOG.schema, Clustered("log_id"))
BY_EMPLOYEE = CoveringCopy.of(
    BASE, EMPLOYEE_LOG, "covering", "employee_id", LOGIN_CONTENT_COLUMNS
)
JOURNAL = StoredTable("journal", VALIDATED_SCHEMA, Unsorted("change_id"))
QUARANTINE = StoredTable("quarantine", VALIDATED_SCHEMA, Unsorted("change_id"))


class CopyMismatchError(RuntimeError):
    """Raised when the covering copy and the base table contain different logins."""


class LoginLog:
    """A stored login log and the tables that must stay in sync with it.

    These are an optional covering copy sorted by employee, a journal of all ingested changes and
    a quarantine of rejected changes. All are committed atomically, so the copy is never stale
    and rerunning an interrupted job applies each change exactly once.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    def load(self, logins: DataFrame) -> None:
        """Overwrite the log with `logins`, written in `log_id` order."""
        with self.store.change() as txn:
            txn.replace(
                BASE, logins, tasks=choose_task_count(txn.spark, logins.count())
            )
            if BY_EMPLOYEE.exists(txn):
                BY_EMPLOYEE.rebuild(txn)

    def adopt(self, path: str) -> None:
        """Register the Parquet files at `path` as the full log without copying or changing them."""
        with self.store.change() as txn:
            txn.adopt(BASE, path)
            if BY_EMPLOYEE.exists(txn):
                BY_EMPLOYEE.rebuild(txn)

    def create_covering_copy(self) -> None:
        """Create or replace the narrow covering copy used for lookups by employee.

        Merges only write deltas alongside the copy. Call this periodically to compact them.
        """
        with self.store.change() as txn:
            BY_EMPLOYEE.rebuild(txn)

    def drop_covering_copy(self) -> None:
        with self.store.change() as txn:
            BY_EMPLOYEE.drop(txn)

    def has_covering_copy(self) -> bool:
        return BY_EMPLOYEE.exists(self.store.current())

    def read(self) -> DataFrame:
        return self.store.read(BASE)

    def covering_copy(self) -> DataFrame:
        return BY_EMPLOYEE.read(self.store.current())

    def quarantine(self) -> DataFrame:
        """Return the rejected changes, with the rejection reason in `verdict`."""
        return self.store.read(QUARANTINE)

    def key_range(self, after_id: int, max_id: int) -> DataFrame:
        """Return logins with `after_id` < `log_id` <= `max_id`, pruning files outside the range."""
        return self.store.current().read_range(BASE, index(after_id) + 1, index(max_id))

    def last_log_id(self) -> int:
        """Return the maximum `log_id`, or 0 if the log is empty."""
        return self.store.current().greatest_key(BASE) or 0

    def lookup(
        self, employee_id: int, force_base: bool = False, version: Version | None = None
    ) -> DataFrame:
        """Return one employee's login times and notes, using the covering copy if it exists.

        Pin a store `version` to avoid resolving the latest version on every lookup.
        """
        version = version or self.store.current()
        if force_base or not BY_EMPLOYEE.exists(version):
            return get_logins_for_employee(version.read(BASE), employee_id)
        return BY_EMPLOYEE.read_range(version, employee_id, employee_id).drop(
            "employee_id"
        )

    def lookup_many(
        self, employee_ids: DataFrame, force_base: bool = False
    ) -> DataFrame:
        """Look up logins for a batch of employees, which is far cheaper than individual lookups."""
        version = self.store.current()
        if force_base or not BY_EMPLOYEE.exists(version):
            return get_logins_for_employees(version.read(BASE), employee_ids)
        return get_logins_for_employees(
            BY_EMPLOYEE.read_near(version, employee_ids), employee_ids
        )

    def verify(self, employee_id: int | None = None) -> None:
        """Check that the covering copy matches the base table for one or all employees."""
        if employee_id is None:
            results = self.covering_copy(), self.read().select(*LOGIN_CONTENT_COLUMNS)
        else:
            results = self.lookup(employee_id), self.lookup(
                employee_id, force_base=True
            )
        if not multisets_equal(*results):
            raise CopyMismatchError(
                f"the covering copy in {self.store.path} must be rebuilt"
            )

    def append(
        self, feed: DataFrame, employees: DataFrame, load_time: datetime | None = None
    ) -> DataFrame:
        """Append the feed's valid new logins and return them as stored. Updates are ignored."""
        with self.store.change() as txn:
            new_logins = txn.unseen(
                JOURNAL, feed.where(F.isnull("log_id")), distinct=True
            )
            accepted = _journal_and_quarantine(
                txn, validate_changes(new_logins, txn.read(BASE, []), employees)
            )
            appended = _insert_new_logins(txn, accepted, resolve_load_time(load_time))
            BY_EMPLOYEE.follow(txn, appended)
            return appended

    def merge(
        self,
        feed: DataFrame,
        employees: DataFrame | None,
        load_time: datetime | None = None,
        max_notes_length: int | None = MAX_NOTES_LENGTH,
    ) -> None:
        """Apply the feed's valid inserts and updates, rewriting only the affected files.

        Each row keeps its latest update, even if that update arrived in an earlier merge.
        """
        with self.store.change() as txn:
            prior_changes = txn.read(JOURNAL).where(is_accepted())
            pruned_base = txn.read_near(BASE, feed)
            new_changes = txn.unseen(JOURNAL, feed, distinct=True)
            existing = prefilter_join_keys(pruned_base, feed, "log_id")
            accepted = _journal_and_quarantine(
                txn,
                validate_changes(new_changes, existing, employees, max_notes_length),
            )
            updates = snapshot(_get_latest_updates(accepted, prior_changes))
            txn.update(BASE, updates, _apply_latest_update)
            appended = _insert_new_logins(txn, accepted, resolve_load_time(load_time))
            upserted = updates.select("winner.*").unionByName(
                appended, allowMissingColumns=True
            )
            BY_EMPLOYEE.follow(
                txn, upserted, removed=pruned_base.join(updates, "log_id", "semi")
            )


def _journal_and_quarantine(txn: Transaction, validated: DataFrame) -> DataFrame:
    """Journal validated changes, quarantine the rejected ones and return the accepted ones."""
    journalled = txn.append(JOURNAL, validated)
    txn.append(QUARANTINE, journalled.where(~is_accepted()))
    return journalled.where(is_accepted())


def _insert_new_logins(
    txn: Transaction, accepted: DataFrame, load_time: datetime
) -> DataFrame:
    """Append the accepted inserts, assigning `log_id` values in `change_id` order."""
    logins = accepted.where(F.isnull("log_id")).select(
        "change_id", *LOGIN_CONTENT_COLUMNS
    )
    numbered = add_ordered_row_numbers(logins, ["change_id"], "log_id")
    with_ids = assign_identity(numbered, EMPLOYEE_LOG.identity, txn.greatest_key(BASE))
    return txn.append(
        BASE, conform_to_schema(with_ids, EMPLOYEE_LOG, load_time), arranged=True
    )


def _get_latest_updates(accepted: DataFrame, prior_changes: DataFrame) -> DataFrame:
    latest_incoming = (
        accepted.where(F.isnotnull("log_id")).groupBy("log_id").agg(latest_change())
    )
    prior_candidates = prior_changes.where(
        F.col("changed_at") >= accepted.agg(F.min("changed_at")).scalar()
    )
    latest_applied = prior_candidates.groupBy("log_id").agg(
        latest_change().alias("applied")
    )
    return latest_incoming.join(latest_applied, "log_id", "left").select(
        "log_id", F.greatest("winner", "applied").alias("winner")
    )


def _apply_latest_update(logins: DataFrame) -> DataFrame:
    update = F.col("winner")
    column_mapping = {name: name for name in LOGIN_CONTENT_COLUMNS} | {
        "modified_date": "changed_at"
    }
    return logins.withColumns(
        {
            name: F.nvl2(update, update[source], name)
            for name, source in column_mapping.items()
        }
    )
