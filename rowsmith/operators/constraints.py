"""Queries that find constraint violations, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowsmith.functions.bitmaps import bitmap_word_base, bitmap_word_mask


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return whether any rule's violation condition is true."""
    return reduce(or_, rules.values())


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the rules whose violation condition is true."""
    return F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )


def find_missing_values(
    df: DataFrame, id_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return one (`row_id`, `column_name`) row per null in a required column."""
    null_checks = {name: F.isnull(name) for name in required_cols}
    return df.where(violates_any_rule(null_checks)).select(
        F.col(id_col).alias("row_id"),
        F.explode(violated_rule_names(null_checks)).alias("column_name"),
    )


def find_length_violations(
    df: DataFrame, id_col: str, column: str, max_length: int
) -> DataFrame:
    """Return the ID, `length` and `excess` of rows whose text exceeds `max_length` code points."""
    length = F.length(column)
    return df.where(length > max_length).select(
        id_col, length.alias("length"), (length - max_length).alias("excess")
    )


def fails_cast(column: str, data_type: str) -> Column:
    """Return whether a value is non-null but cannot be cast to `data_type`."""
    return F.isnotnull(column) & F.col(column).try_cast(data_type).isNull()


def find_key_conflicts(
    batch: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per batch key that is null, duplicated in the batch or already stored."""
    is_null = reduce(or_, map(F.isnull, key_cols))
    return (
        batch.groupBy(*key_cols)
        .agg(F.count("*").alias("batch_rows"))
        .join(
            existing.select(*key_cols, F.lit(True).alias("is_stored")),
            list(key_cols),
            "left",
        )
        .select(
            *key_cols,
            "batch_rows",
            is_null.alias("is_null_key"),
            (~is_null & (F.col("batch_rows") > 1)).alias("is_repeated"),
            F.isnotnull("is_stored").alias("is_stored"),
        )
        .where("is_null_key OR is_repeated OR is_stored")
    )


def count_duplicate_keys(keys_df: DataFrame) -> DataFrame:
    """Return `surplus` counts that sum to the number of rows beyond each key's first occurrence.

    Rows containing a null are ignored. A single integer key is packed into bitmasks before the
    shuffle, so checking a dense key for uniqueness shuffles only a small fraction of the data.
    """
    row_count = F.count("*")
    if len(keys_df.columns) == 1 and isinstance(
        keys_df.schema[0].dataType, IntegralType
    ):
        [key] = keys_df.columns
        grouped = keys_df.dropna().groupBy(bitmap_word_base(key))
        distinct_count = F.bit_count(bitmap_word_mask(key))
    else:
        grouped = keys_df.dropna().groupBy(*keys_df.columns)
        distinct_count = F.lit(1)
    return (
        grouped.agg((row_count - distinct_count).alias("surplus"))
        .where("surplus > 0")
        .select("surplus")
    )


def orphans(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null `key` is missing from the parent's column of the same name."""
    return df.where(F.isnotnull(key)).join(parent.select(key), key, "left_anti")


def flag_orphans(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that marks orphan rows. `key` must be unique in the parent."""
    joined = df.join(parent.select(key, F.lit(False).alias(flag_col)), key, "left")
    return joined.select(
        *df.columns, F.coalesce(flag_col, F.isnotnull(key)).alias(flag_col)
    )


def check_non_empty(guards: Mapping[str, DataFrame]) -> DataFrame:
    """Return (`guard_name`, `has_rows`) per named DataFrame, reading each only to its first row."""
    checks = [
        F.struct(F.lit(name).alias("guard_name"), df.exists().alias("has_rows"))
        for name, df in guards.items()
    ]
    single_row_df = next(iter(guards.values())).sparkSession.range(0, 1, 1, 1)
    return single_row_df.select(F.array(*checks).alias("answers")).select(
        F.inline("answers")
    )
