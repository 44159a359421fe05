"""Named queries that run the warehouse jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.loading import conform_to_schema
from rowsmith.operators.numbering import add_unordered_row_numbers, numbers
from rowsmith.plans.defaults import LOAD_TIME, SEED
from rowsmith.plans.warehouse import build, staging
from rowsmith.plans.warehouse.tables import PRODUCTS
from rowsmith.sources.catalog import current_namespace, scratch_namespace
from rowsmith.sources.inputs import read_input


def _read_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "warehouse_products")


def gen_warehouse_products(
    spark: SparkSession, sf_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate synthetic warehouse products with the same row count as the input."""
    generated = build.generate_products(
        numbers(spark, _read_products(spark, sf_dir).count()), seed
    )
    return conform_to_schema(generated, PRODUCTS, LOAD_TIME)


def warehouse_build(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Build a warehouse of the input's size from a numbers table and return its products."""
    count = _read_products(spark, sf_dir).count()
    with scratch_namespace(spark, "warehouse") as namespace:
        return build.build_warehouse(namespace, count, seed).products.read()


def recode_reprice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products below the price ceiling with remapped categories and a 10% markup."""
    return staging.Repricing().apply(_read_products(spark, sf_dir))


def warehouse_staging_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage repriced products in a session table, append them to a copy and join them back."""
    with scratch_namespace(spark, "warehouse") as namespace:
        working_copy = namespace.select_into(
            PRODUCTS.name, _read_products(spark, sf_dir)
        )
        return staging.stage_and_append(working_copy, staging.MANUAL_ROWS)


def warehouse_scratch_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage repriced products in a uniquely named table that is dropped before returning."""
    namespace = current_namespace(spark)
    products = _read_products(spark, sf_dir)
    return staging.stage_in_scratch_table(namespace, products, staging.MANUAL_ROWS)


def warehouse_inline_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join products to their repriced rows, for users without CREATE TABLE permission."""
    return staging.stage_inline(_read_products(spark, sf_dir))


def table_preview(spark: SparkSession, sf_dir: str, limit: int = 100) -> DataFrame:
    """Return up to `limit` arbitrary warehouse products, stopping the scan at the limit."""
    return _read_products(spark, sf_dir).limit(limit)


def product_union_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union warehouse products and the product dimension by position, keeping duplicates."""
    return _read_products(spark, sf_dir).union(
        read_input(spark, sf_dir, "star_products")
    )


def row_number_unordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the keyless warehouse products consecutively from 1, in arbitrary order."""
    products = _read_products(spark, sf_dir)
    return add_unordered_row_numbers(products, "row_no").select(
        "row_no", *products.columns
    )


def row_uuid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a UUID to each row of the keyless warehouse products table."""
    return _read_products(spark, sf_dir).select(F.uuid().alias("row_uuid"), "*")
