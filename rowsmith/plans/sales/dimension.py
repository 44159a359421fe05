"""Upsert warehouse products, which have no primary key, into the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.plans.sales.tables import PRODUCTS
from rowsmith.sources.inputs import SCHEMAS
from rowsmith.sources.layouts import Clustered
from rowsmith.sources.scratch import snapshot_with_count
from rowsmith.sources.store import Store, StoredTable

DIMENSION = StoredTable("products", PRODUCTS.schema, Clustered("product_id"))
NULL_ID_PRODUCTS = StoredTable("without_id", SCHEMAS["warehouse_products"])

_ATTRIBUTES = ("product_name", "category", "price")


class ProductDimension:
    """The stored product dimension, with one row per `product_id`."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def adopt(self, path: str) -> None:
        """Register Parquet files at `path` as the dimension without copying or changing them."""
        with self.store.change() as txn:
            txn.adopt(DIMENSION, path)

    def read(self) -> DataFrame:
        return self.store.read(DIMENSION)

    def set_aside(self) -> DataFrame:
        """Return the rows that the latest upsert rejected for having a null `product_id`."""
        return self.store.read(NULL_ID_PRODUCTS)

    def upsert(self, warehouse_products: DataFrame) -> DataFrame:
        """Upsert by `product_id` and return the dimension with an `outcome` for each row.

        Duplicate ids resolve to the highest-priced row. Nulls do not overwrite existing values.
        """
        with self.store.change() as txn:
            txn.replace(
                NULL_ID_PRODUCTS, warehouse_products.where(F.isnull("product_id"))
            )
            existing = txn.read_near(DIMENSION, warehouse_products)
            changes, change_count = snapshot_with_count(
                _detect_changes(warehouse_products, existing)
            )
            upserts = changes.drop("outcome")
            if change_count:
                txn.rewrite(
                    DIMENSION,
                    upserts,
                    lambda target: target.join(upserts, "product_id", "anti").union(
                        upserts
                    ),
                )
            outcomes = changes.select("product_id", "outcome")
            merged = txn.read(DIMENSION).join(outcomes, "product_id", "left")
            return merged.fillna("unchanged", ["outcome"])


def _detect_changes(warehouse_products: DataFrame, existing: DataFrame) -> DataFrame:
    candidate = F.struct(
        "price", "product_name", F.col("product_category").alias("category")
    )
    deduplicated = (
        warehouse_products.where(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.max(candidate).alias("new"))
    )
    old_values = existing.select("product_id", F.struct(*_ATTRIBUTES).alias("old"))
    merged_columns = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in _ATTRIBUTES
    ]
    outcome = F.when(F.isnull("old"), "inserted").when(
        F.col("merged") != F.col("old"), "updated"
    )
    return (
        deduplicated.join(old_values, "product_id", "left")
        .withColumn("merged", F.struct(*merged_columns))
        .select("product_id", "merged.*", outcome.alias("outcome"))
        .where(F.isnotnull("outcome"))
    )
