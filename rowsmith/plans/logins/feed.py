"""Validation and deduplication rules for the login change feed, shared by batch and streaming jobs.

A change with a null `log_id` is an insert. Any other change updates the log row with that id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.constraints import flag_orphans
from rowsmith.plans.logins.tables import LOGIN_CONTENT_COLUMNS, MAX_NOTES_LENGTH
from rowsmith.sources.inputs import SCHEMAS

ACCEPTED = "accepted"
VALIDATED_SCHEMA = f"{SCHEMAS['login_feed']}, verdict string"


def validate_changes(
    changes: DataFrame,
    log: DataFrame,
    employees: DataFrame | None,
    max_notes_length: int | None = MAX_NOTES_LENGTH,
) -> DataFrame:
    """Add a `verdict` column with the first validation rule each change fails, or 'accepted'.

    Passing None for `employees` or `max_notes_length` disables the corresponding rule.
    """
    flagged = flag_orphans(changes, log, "log_id", "_no_log_row")
    verdict = F.when(F.isnull("employee_id"), "null_employee")
    if employees is not None:
        flagged = flag_orphans(flagged, employees, "employee_id", "_no_employee")
        verdict = verdict.when(F.col("_no_employee"), "unknown_employee")
    if max_notes_length is not None:
        verdict = verdict.when(F.length("notes") > max_notes_length, "notes_too_long")
    verdict = verdict.when(F.col("_no_log_row"), "unknown_log_row").otherwise(ACCEPTED)
    return flagged.select(*changes.columns, verdict.alias("verdict"))


def is_accepted() -> Column:
    """Return whether a change passed validation."""
    return F.col("verdict") == ACCEPTED


def latest_change() -> Column:
    """Return an aggregate, `winner`, for the latest change by source timestamp, then change id."""
    return F.max(F.struct("changed_at", "change_id", *LOGIN_CONTENT_COLUMNS)).alias(
        "winner"
    )
