"""Generate products, customers and sales, and build the star schema from scratch."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.hashing import DeterministicRandom
from rowsmith.functions.money import to_money
from rowsmith.functions.text import cycle_labels, concat_or_null
from rowsmith.functions.times import add_days, resolve_load_time, timestamp_literal
from rowsmith.operators.numbering import ROW_NUMBER_COLUMN, numbers
from rowsmith.plans.sales.tables import CUSTOMERS, PRODUCTS, SALES
from rowsmith.plans.warehouse.build import CATEGORIES, random_amount
from rowsmith.sources.catalog import Namespace, Table

# Data generation settings. All ranges are inclusive.
REGIONS = ("North", "South", "East", "West")
LIST_PRICE_RANGE = (10, 110)
SALE_AGE_DAYS_RANGE = (0, 364)
QUANTITY_RANGE = (1, 5)


class StarSchema(NamedTuple):
    products: Table
    customers: Table
    sales: Table


def generate_products(numbered: DataFrame, seed: int) -> DataFrame:
    """Generate one numbered product per row with a round-robin category and uniform random price."""
    row_number = F.col(ROW_NUMBER_COLUMN)
    min_price, max_price = LIST_PRICE_RANGE
    price = min_price + (max_price - min_price) * DeterministicRandom(
        seed, row_number
    ).unit("list price")
    return numbered.select(
        row_number.alias("product_id"),
        concat_or_null("Product ", row_number).alias("product_name"),
        cycle_labels(row_number, CATEGORIES).alias("category"),
        to_money(price).alias("price"),
    )


def generate_customers(numbered: DataFrame) -> DataFrame:
    """Generate one customer per row with numbered names and a round-robin region."""
    row_number = F.col(ROW_NUMBER_COLUMN)
    return numbered.select(
        row_number.alias("customer_id"),
        concat_or_null("CustomerFirst", row_number).alias("first_name"),
        concat_or_null("CustomerLast", row_number).alias("last_name"),
        cycle_labels(row_number, REGIONS).alias("region"),
    )


def generate_sales(
    numbered: DataFrame,
    product_count: int,
    customer_count: int,
    seed: int,
    load_time: datetime,
) -> DataFrame:
    """Generate one sale per row, dated within the year up to `load_time`.

    The amount is sampled independently of price and quantity.
    """
    rng = DeterministicRandom(seed, F.col(ROW_NUMBER_COLUMN))

    def sample_foreign_key(name: str, count: int) -> Column:
        return (rng.integer(name, 1, count) if count else F.lit(None)).alias(name)

    sold_at = add_days(
        timestamp_literal(load_time), -rng.integer("sale age", *SALE_AGE_DAYS_RANGE)
    )
    return numbered.select(
        F.col(ROW_NUMBER_COLUMN).alias("sale_id"),
        sample_foreign_key("product_id", product_count),
        sample_foreign_key("customer_id", customer_count),
        sold_at.alias("sale_date"),
        rng.integer("quantity", *QUANTITY_RANGE).alias("quantity"),
        random_amount(rng, "sale amount").alias("total_amount"),
    )


def build_star_schema(
    namespace: Namespace,
    product_count: int = 1_000,
    customer_count: int = 1_000,
    sale_count: int = 10_000,
    seed: int = 1,
    load_time: datetime | None = None,
) -> StarSchema:
    """Rebuild the namespace and load both dimensions, then load sales if neither is empty."""
    spark = namespace.spark
    load_time = resolve_load_time(load_time)
    drop_star_schema(namespace)
    namespace.create()
    products, customers, sales = map(
        namespace.create_table, (PRODUCTS, CUSTOMERS, SALES)
    )
    products_df = generate_products(numbers(spark, product_count), seed)
    products.insert(products_df, repeatable=True, order_by="product_id")
    customers_df = generate_customers(numbers(spark, customer_count))
    customers.insert(customers_df, repeatable=True, order_by="customer_id")
    if product_count and customer_count:
        numbered = numbers(spark, sale_count)
        sales_df = generate_sales(
            numbered, product_count, customer_count, seed, load_time
        )
        sales.insert(sales_df, repeatable=True, order_by="sale_id")
    return StarSchema(products, customers, sales)


def drop_star_schema(namespace: Namespace) -> None:
    """Drop the namespace if it exists, removing the fact table before its dimensions."""
    namespace.drop()
