"""Named queries that run the sales jobs on a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import cycle_labels
from rowsmith.operators.loading import conform_to_schema
from rowsmith.operators.numbering import (
    ROW_NUMBER_COLUMN,
    add_ordered_row_numbers,
    numbers,
)
from rowsmith.plans.defaults import LOAD_TIME, SEED
from rowsmith.plans.sales import build, landing, marts, reports
from rowsmith.plans.sales.dimension import ProductDimension
from rowsmith.plans.sales.tables import SALES
from rowsmith.sources.catalog import scratch_namespace
from rowsmith.sources.inputs import input_path, read_input, read_inputs
from rowsmith.sources.store import Store


def _read_star_schema(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_inputs(spark, sf_dir, "star_sales", "star_products", "star_customers")


def gen_star_products(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a synthetic product dimension with the same row count as the input."""
    count = read_input(spark, sf_dir, "star_products").count()
    return build.generate_products(numbers(spark, count), seed)


def gen_star_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a synthetic customer dimension with the same row count as the input."""
    count = read_input(spark, sf_dir, "star_customers").count()
    return build.generate_customers(numbers(spark, count))


def gen_star_sales(
    spark: SparkSession, sf_dir: str, seed: int = SEED, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Generate a fact table of the input's size, with foreign keys to the synthetic dimensions."""
    n_sales, n_products, n_customers = (
        df.count() for df in _read_star_schema(spark, sf_dir)
    )
    generated = build.generate_sales(
        numbers(spark, n_sales), n_products, n_customers, seed, load_time
    )
    return conform_to_schema(generated, SALES, load_time)


def star_schema_build(
    spark: SparkSession, sf_dir: str, seed: int = SEED, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build a star schema of the input's size, enforcing key constraints, and return its sales."""
    n_sales, n_products, n_customers = (
        df.count() for df in _read_star_schema(spark, sf_dir)
    )
    with scratch_namespace(spark, "star") as namespace:
        star = build.build_star_schema(
            namespace, n_products, n_customers, n_sales, seed, load_time
        )
        return star.sales.read()


def conform_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast landing data to the fact table's types and flag rows that do not conform."""
    conformed = landing.conform_lines(read_input(spark, sf_dir, "sale_landing"))
    return conformed.select("line_id", "sale_date", "quantity", "total_amount", "fits")


def sales_batch_load(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Load valid landing batches into a copy of the fact table and return the new sales."""
    facts = landing.SalesFacts(Store(spark, store))
    if facts.store.is_new():
        facts.adopt(input_path(sf_dir, "star_sales"))
    tables = read_inputs(
        spark, sf_dir, "sale_landing", "star_products", "star_customers"
    )
    return facts.load_batches(*tables)


def sales_quarantine_release(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Load landing batches, then release quarantined ones by adding missing dimension keys."""
    facts = landing.SalesFacts(Store(spark, store))
    sales_batch_load(spark, sf_dir, facts.store.path)
    dimension_paths = input_path(sf_dir, "star_products"), input_path(
        sf_dir, "star_customers"
    )
    facts.adopt_dimensions(*dimension_paths)
    return facts.release()


def product_dimension_upsert(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert warehouse products into a copy of the product dimension and return the full table."""
    dimension = ProductDimension(Store(spark, store))
    if dimension.store.is_new():
        dimension.adopt(input_path(sf_dir, "star_products"))
    return dimension.upsert(read_input(spark, sf_dir, "warehouse_products"))


def sales_summary_refresh(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Materialize monthly sales totals, then refresh the months affected by landing rows."""
    summary = marts.MonthlySummary(Store(spark, store))
    if summary.store.is_new():
        summary.rebuild(read_input(spark, sf_dir, "star_sales"))
    summary.refresh(read_input(spark, sf_dir, "sale_landing"))
    return summary.read()


def sales_wide_table(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Denormalize the star schema and store it as a wide table partitioned by month."""
    return marts.publish_wide_sales(
        Store(spark, store), *_read_star_schema(spark, sf_dir)
    )


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales by region, category and month, with all subtotals and the grand total."""
    return reports.build_sales_cube(*_read_star_schema(spark, sf_dir))


def sales_coverage_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals for every region, category and month, including combinations with no sales."""
    return reports.build_coverage_grid(*_read_star_schema(spark, sf_dir))


def top_products_per_region(
    spark: SparkSession, sf_dir: str, per_region: int = 10
) -> DataFrame:
    """Return the top `per_region` products by revenue in each region."""
    return reports.get_top_products(*_read_star_schema(spark, sf_dir), per_region)


def sales_period_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue per category with year-to-date and prior-year figures."""
    return reports.compare_periods(
        *read_inputs(spark, sf_dir, "star_sales", "star_products")
    )


def sale_amount_variance(
    spark: SparkSession, sf_dir: str, pack_size: int = 3
) -> DataFrame:
    """Compute each sale's variance from its list amount, exact to the cent."""
    sales, products = read_inputs(spark, sf_dir, "star_sales", "star_products")
    return reports.compute_amount_variance(sales, products, pack_size)


def customer_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build customer display labels in null-as-empty and null-propagating variants."""
    return reports.build_display_labels(read_input(spark, sf_dir, "star_customers"))


def round_robin_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the four regions to sales round-robin, ordered by `sale_id`."""
    sales = read_input(spark, sf_dir, "star_sales").select("sale_id")
    label = cycle_labels(F.col(ROW_NUMBER_COLUMN), build.REGIONS)
    return add_ordered_row_numbers(sales, ["sale_id"]).select(
        "sale_id", label.alias("label")
    )
