"""Insert steps: bind columns, assign keys, check constraints, cast values and apply defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import timestamp_literal
from rowsmith.operators.constraints import (
    violates_any_rule,
    violated_rule_names,
    fails_cast,
    orphans,
    count_duplicate_keys,
)
from rowsmith.sources.definitions import LOAD_TIME, Field, Identity, TableDefinition


class ConstraintError(ValueError):
    """Raised when a batch violates table constraints. `violations` maps rules to row counts."""

    def __init__(self, table: str, violations: Mapping[str, int]) -> None:
        details = "; ".join(
            f"{rule} ({row_count} rows)"
            for rule, row_count in sorted(violations.items())
        )
        super().__init__(f"nothing was written to {table}: {details}")
        self.violations = dict(violations)


def bind_columns(
    df: DataFrame, table: TableDefinition, columns: Sequence[str] | None = None
) -> DataFrame:
    """Map input columns to table columns: by position if `columns` is given, otherwise by name."""
    names = list(columns or df.columns)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values do not match the columns {names}")
    if len(set(names)) < len(names) or not set(names) <= set(table.columns):
        raise ValueError(
            f"{names} must be different columns of {table.name}: {table.columns}"
        )
    return df.toDF(*names)


def last_identity(existing: DataFrame, identity: Identity) -> int | None:
    """Return the table's last assigned identity value, or None if the table is empty."""
    agg_fn = F.max if identity.step > 0 else F.min
    return existing.agg(agg_fn(identity.column)).first()[0]


def assign_identity(
    df: DataFrame, identity: Identity, last_id: int | None
) -> DataFrame:
    """Replace row numbers 1..n in the identity column with the identity values after `last_id`."""
    first_id = identity.seed if last_id is None else last_id + identity.step
    row_number = F.col(identity.column).cast("bigint")
    return df.withColumn(identity.column, (row_number - 1) * identity.step + first_id)


def conform_to_schema(
    df: DataFrame, table: TableDefinition, load_time: datetime
) -> DataFrame:
    """Conform a DataFrame to the table's schema.

    Values are cast to their column's type. An omitted column gets its default, or null if it has
    none. Explicit nulls are preserved.
    """
    values = _build_column_values(df, table, load_time)
    return df.select(*(value.alias(name) for name, value in values.items()))


def _build_column_values(
    batch: DataFrame, table: TableDefinition, load_time: datetime
) -> dict[str, Column]:
    def resolve_value(field: Field) -> Column:
        if field.name in batch.columns:
            return F.col(field.name)
        if field.default == LOAD_TIME:
            return timestamp_literal(load_time)
        return F.expr(field.default or "NULL")

    return {
        field.name: resolve_value(field).try_cast(field.value_type)
        for field in table.fields
    }


def _build_row_constraints(
    batch: DataFrame, table: TableDefinition, load_time: datetime
) -> dict[str, Column]:
    """Build violation conditions for all row-level constraints, to be checked in a single pass."""
    values = _build_column_values(batch, table, load_time)
    rules = {
        f"{name} does not fit {table[name].type}": fails_cast(
            name, table[name].value_type
        )
        for name, source_type in batch.dtypes
        if source_type != table[name].value_type
    }
    for name, value in values.items():
        if table[name].required or name in table.primary_key:
            rules[f"{name} is null"] = value.isNull()
        if table[name].max_length is not None:
            rules[f"{name} is too long"] = F.length(value) > table[name].max_length
    return rules


def _with_stored_keys(batch_keys: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Union batch keys with stored keys in their range, pushing the range filter to the scan."""
    if existing is None:
        return batch_keys
    leading_col = batch_keys.columns[0]
    min_key, max_key = (
        batch_keys.agg(agg_fn(leading_col)).scalar() for agg_fn in (F.min, F.max)
    )
    return batch_keys.union(
        existing.where(F.col(leading_col).between(min_key, max_key)).select(
            *batch_keys.columns
        )
    )


def validate_insert(
    batch: DataFrame,
    table: TableDefinition,
    existing: DataFrame | None,
    parent_keys: Mapping[str, DataFrame],
    load_time: datetime,
) -> DataFrame:
    """Return the conformed batch, or raise a `ConstraintError` listing every violated rule.

    `existing` is the table's current data, if any. `parent_keys` maps each foreign key to a
    DataFrame of allowed values. A single query checks all rules and returns one count per rule.
    """
    conformed = conform_to_schema(batch, table, load_time)
    violation_dfs = []
    if rules := _build_row_constraints(batch, table, load_time):
        invalid_rows = batch.where(violates_any_rule(rules))
        violation_dfs.append(
            invalid_rows.select(F.explode(violated_rule_names(rules)), F.lit(1))
        )
    if table.primary_key:
        duplicate_counts = count_duplicate_keys(
            _with_stored_keys(conformed.select(*table.primary_key), existing)
        )
        violation_dfs.append(
            duplicate_counts.select(F.lit("primary key is not unique"), "surplus")
        )
    for key, allowed_values in parent_keys.items():
        orphan_counts = orphans(
            conformed.groupBy(key).count(), allowed_values.toDF(key), key
        )
        violation_dfs.append(
            orphan_counts.select(F.lit(f"{key} has no parent"), "count")
        )
    if violation_dfs:
        all_violations = reduce(DataFrame.union, violation_dfs).toDF("rule", "rows")
        violation_counts = dict(all_violations.groupBy("rule").sum("rows").collect())
        if violation_counts:
            raise ConstraintError(table.name, violation_counts)
    return conformed
