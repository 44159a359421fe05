"""Load sales from the landing table into the fact table, atomically per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.times import resolve_load_time
from rowsmith.operators.constraints import (
    violates_any_rule,
    violated_rule_names,
    fails_cast,
    flag_orphans,
)
from rowsmith.operators.joins import join_aggregate
from rowsmith.operators.loading import assign_identity, conform_to_schema
from rowsmith.operators.numbering import add_ordered_row_numbers
from rowsmith.plans.sales.tables import CUSTOMERS, PRODUCTS, SALES
from rowsmith.sources.definitions import TableDefinition
from rowsmith.sources.inputs import SCHEMAS
from rowsmith.sources.layouts import Unsorted
from rowsmith.sources.scratch import snapshot
from rowsmith.sources.store import Transaction, Store, StoredTable

# `line_id` links a sale to its landing row. It is null for sales from other sources.
FACTS = StoredTable("sales", f"{SALES.schema}, line_id bigint", Unsorted("sale_id"))
LOADED_LINES = StoredTable(
    "loaded_lines", SCHEMAS["sale_landing"], Unsorted("batch_id")
)
QUARANTINE = StoredTable(
    "quarantine",
    f"{SCHEMAS['sale_landing']}, violations array<string>",
    Unsorted("line_id"),
)
PRODUCT_COPY = StoredTable("products", PRODUCTS.schema, Unsorted("product_id"))
CUSTOMER_COPY = StoredTable("customers", CUSTOMERS.schema, Unsorted("customer_id"))

_NARROWED_COLUMNS = ("quantity", "total_amount")


def _out_of_range_checks() -> dict[str, Column]:
    return {
        f"{name}_out_of_range": fails_cast(name, SALES[name].type)
        for name in _NARROWED_COLUMNS
    }


def conform_lines(lines: DataFrame) -> DataFrame:
    """Cast lines to fact table types. Out-of-range values become null and set `fits` to false."""
    cast_columns = {
        name: F.col(name).try_cast(SALES[name].type) for name in _NARROWED_COLUMNS
    }
    return lines.withColumns(
        {
            "sale_date": F.col("sold_at").cast("date"),
            "fits": ~violates_any_rule(_out_of_range_checks()),
            **cast_columns,
        }
    )


def validate_batches(
    lines: DataFrame, products: DataFrame, customers: DataFrame, loaded_lines: DataFrame
) -> DataFrame:
    """Add each line's `violations` and an `is_clean` flag that is true if its batch has none."""
    loaded_batches = loaded_lines.groupBy("batch_id").agg(
        F.lit(True).alias("batch_already_loaded")
    )
    flagged = flag_orphans(lines, products, "product_id", "unknown_product")
    flagged = flag_orphans(flagged, customers, "customer_id", "unknown_customer")
    flagged = snapshot(join_aggregate(flagged, loaded_batches, ["batch_id"], "left"))
    rules = _out_of_range_checks() | {
        flag: F.col(flag) for flag in flagged.drop(*lines.columns).columns
    }
    invalid_batches = snapshot(
        flagged.where(violates_any_rule(rules)).groupBy("batch_id").count()
    )
    return flagged.join(invalid_batches, "batch_id", "left").select(
        *lines.columns,
        violated_rule_names(rules).alias("violations"),
        F.isnull("count").alias("is_clean"),
    )


class SalesFacts:
    """The stored fact table, committed atomically with its loaded lines and quarantine tables."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def adopt(self, path: str) -> None:
        """Register Parquet files at `path` as the fact table without copying or changing them."""
        with self.store.change() as txn:
            txn.adopt(FACTS, path)

    def adopt_dimensions(self, products_path: str, customers_path: str) -> None:
        """Initialize the dimension copies that `release` appends to, if they do not exist."""
        with self.store.change() as txn:
            for table, path in (
                (PRODUCT_COPY, products_path),
                (CUSTOMER_COPY, customers_path),
            ):
                if not txn.has(table):
                    txn.adopt(table, path)

    def read(self) -> DataFrame:
        return self.store.read(FACTS)

    def quarantine(self) -> DataFrame:
        """Return all lines of rejected batches, each with its own `violations` (possibly empty)."""
        return self.store.read(QUARANTINE)

    def load_batches(
        self, landing: DataFrame, products: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Append fully valid batches in `line_id` order and return the new sales.

        Previously loaded lines are skipped. New lines in an already loaded batch may be
        late-arriving data or a duplicate delivery, so they are quarantined. A rejected batch is
        revalidated on each submission, since its missing products or customers may have arrived.
        It then either leaves the quarantine or remains with only its unresolved violations.
        """
        with self.store.change() as txn:
            return _load_facts(txn, landing, products, customers)

    def release(self) -> DataFrame:
        """Add placeholder dimension rows for unknown keys and retry the quarantined batches.

        Return each previously quarantined line with flags for the keys that got placeholders, its
        `sale_id` if it was loaded, and whether it is still `in_quarantine`.
        """
        with self.store.change() as txn:
            if not txn.has(PRODUCT_COPY):
                raise LookupError("the dimensions must be adopted before a release")
            quarantined = txn.read(QUARANTINE)
            new_product_keys = _add_placeholders(
                txn, PRODUCT_COPY, PRODUCTS, quarantined
            )
            new_customer_keys = _add_placeholders(
                txn, CUSTOMER_COPY, CUSTOMERS, quarantined
            )
            dimensions = txn.read(PRODUCT_COPY), txn.read(CUSTOMER_COPY)
            sales = _load_facts(txn, quarantined.drop("violations"), *dimensions)
            keys_by_flag = {
                "placeholder_product": new_product_keys,
                "placeholder_customer": new_customer_keys,
                "in_quarantine": txn.read(QUARANTINE).select("line_id"),
            }
        report = quarantined.join(sales.select("line_id", "sale_id"), "line_id", "left")
        for flag, keys in keys_by_flag.items():
            report = report.join(
                keys.withColumn(flag, F.lit(True)), keys.columns, "left"
            )
        return report.fillna(False, list(keys_by_flag)).select(
            "line_id",
            "batch_id",
            "placeholder_product",
            "placeholder_customer",
            "sale_id",
            "in_quarantine",
        )


def _load_facts(
    txn: Transaction, lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    loaded_lines = txn.read_near(LOADED_LINES, lines)
    validated = validate_batches(
        lines.join(loaded_lines, "line_id", "anti"), products, customers, loaded_lines
    )
    rejected = QUARANTINE.conform(validated.where("NOT is_clean"))
    txn.rewrite(
        QUARANTINE,
        validated,
        lambda target: target.join(validated, "line_id", "anti").union(rejected),
    )
    accepted = txn.append(LOADED_LINES, validated.where("is_clean"))
    numbered = add_ordered_row_numbers(conform_lines(accepted), ["line_id"], "sale_id")
    sales = assign_identity(numbered, SALES.identity, txn.greatest_key(FACTS))
    return txn.append(FACTS, sales).select("sale_id", "line_id", *SALES.columns[1:])


def _add_placeholders(
    txn: Transaction,
    dimension: StoredTable,
    definition: TableDefinition,
    lines: DataFrame,
) -> DataFrame:
    """Insert a row with null attributes for each missing dimension key and return those keys."""
    key = dimension.layout.key
    missing_keys = txn.unseen(dimension, lines.select(key).dropna(), distinct=True)
    return txn.append(
        dimension, conform_to_schema(missing_keys, definition, resolve_load_time())
    ).select(key)
