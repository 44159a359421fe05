"""Generate synthetic products and build the warehouse from scratch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.hashing import DeterministicRandom
from rowsmith.functions.text import cycle_labels, concat_null_as_empty
from rowsmith.operators.numbering import ROW_NUMBER_COLUMN, numbers
from rowsmith.plans.warehouse.tables import NUMBERS, PRODUCTS
from rowsmith.sources.catalog import Namespace, Table

# Data generation settings. Ranges are inclusive at both ends.
CATEGORIES = ("Video Games", "Sports Cards", "VHS")
AMOUNT_MULTIPLIER_RANGE = (1, 5)
AMOUNT_BASE_RANGE = (10, 99)
NUMBERS_PER_PRODUCT = 10


class Warehouse(NamedTuple):
    numbers: Table
    products: Table


def random_amount(rng: DeterministicRandom, name: str) -> Column:
    """Return a random whole-number monetary amount, with small values more likely than large."""
    base = rng.integer(f"{name} base", *AMOUNT_BASE_RANGE)
    return base * rng.integer(f"{name} multiple", *AMOUNT_MULTIPLIER_RANGE)


def generate_products(numbered: DataFrame, seed: int) -> DataFrame:
    """Generate one product per row, with a numbered name, round-robin category and random price."""
    row_number = F.col(ROW_NUMBER_COLUMN)
    return numbered.select(
        row_number.alias("product_id"),
        concat_null_as_empty("Product", row_number).alias("product_name"),
        cycle_labels(row_number, CATEGORIES).alias("product_category"),
        random_amount(DeterministicRandom(seed, row_number), "price").alias("price"),
    )


def build_warehouse(
    namespace: Namespace, product_count: int = 100_000, seed: int = 1
) -> Warehouse:
    """Rebuild the numbers and products tables.

    The namespace may be shared: it is created if missing, and its other tables are not modified.
    """
    namespace.create()
    drop_warehouse(namespace)
    series = namespace.create_table(NUMBERS)
    products = namespace.create_table(PRODUCTS)
    series.insert(
        numbers(namespace.spark, product_count * NUMBERS_PER_PRODUCT), repeatable=True
    )
    generated = generate_products(
        series.read().where(F.col(ROW_NUMBER_COLUMN) <= product_count), seed
    )
    products.insert(generated, PRODUCTS.columns, repeatable=True)
    return Warehouse(series, products)


def drop_warehouse(namespace: Namespace) -> None:
    """Drop the products and numbers tables if they exist."""
    namespace.drop_table(PRODUCTS.name)
    namespace.drop_table(NUMBERS.name)
