"""Reports over the sales star schema.

The dimensions grow over time, so no join uses a broadcast hint. Spark broadcasts them while they
are small; otherwise, adaptive query execution splits partitions skewed by hot or null keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.money import MONEY_TOTAL_TYPE, sum_money
from rowsmith.functions.text import concat_null_as_empty, concat_or_null
from rowsmith.functions.times import month_start
from rowsmith.operators.joins import cross_join_axes

_LINE_AMOUNT_TYPE = "decimal(30,2)"


def sale_month() -> Column:
    """Truncate `sale_date` to the first day of the month."""
    return month_start(F.col("sale_date")).alias("sale_month")


def sale_totals() -> list[Column]:
    """Return the aggregate expressions for `sale_count`, `units` and `revenue`."""
    return [
        F.count("*").alias("sale_count"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
        sum_money("total_amount").alias("revenue"),
    ]


def combined_totals() -> list[Column]:
    """Return aggregate expressions that roll up the results of `sale_totals`."""
    return [
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    ]


def flatten(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join sales to products and customers, leaving nulls where a key has no match."""
    return sales.join(products, "product_id", "left").join(
        customers, "customer_id", "left"
    )


def build_sales_cube(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of sales totals and distinct customer counts by region, category and month.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for region, 2 for category, 1 for month.
    Each customer has one region, so distinct counts are additive across regions. This needs only
    four grouping sets instead of eight, with cross-region totals derived from their results.
    """
    facts = flatten(sales, products, customers).select("*", sale_month())
    grouping_sets = [("category", "sale_month"), ("category",), ("sale_month",), ()]
    by_region = facts.groupingSets(
        [("region", *columns) for columns in grouping_sets],
        "region",
        "category",
        "sale_month",
    ).agg(
        F.grouping_id().alias("rolled_up"),
        *sale_totals(),
        F.count_distinct("customer_id").alias("customers"),
    )
    all_regions = F.col("all_regions")
    return (
        by_region.withColumn("all_regions", F.explode(F.lit([False, True])))
        .groupBy(
            (F.col("rolled_up") + all_regions.cast("int") * 4)
            .cast("int")
            .alias("rolled_up"),
            F.when(~all_regions, F.col("region")).alias("region"),
            "category",
            "sale_month",
        )
        .agg(*combined_totals(), F.sum("customers").alias("customers"))
    )


def build_coverage_grid(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return sale count and revenue for every region, category and month, zero-filling gaps."""
    axes = (
        sales.select(sale_month()),
        customers.select("region"),
        products.select("category"),
    )
    grid = cross_join_axes(*(axis.dropna().distinct() for axis in axes))
    totals = (
        flatten(sales, products, customers)
        .groupBy("region", "category", sale_month())
        .agg(*sale_totals())
    )
    join_keys = ["region", "category", "sale_month"]
    return grid.join(totals, join_keys, "left").select(
        *join_keys,
        F.zeroifnull("sale_count").alias("sale_count"),
        F.zeroifnull("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )


def get_top_products(
    sales: DataFrame, products: DataFrame, customers: DataFrame, per_region: int
) -> DataFrame:
    """Return each region's top products by revenue, breaking ties by lowest `product_id`.

    Spark applies the rank limit before the shuffle, so a region's task receives only the top rows
    from each partition, regardless of how many products the region sells.
    """
    revenue = (
        sales.dropna(subset=["total_amount", "product_id"])
        .join(customers.dropna(subset=["region"]), "customer_id")
        .groupBy("region", "product_id")
        .agg(sum_money("total_amount").alias("revenue"))
    )
    rank_window = Window.partitionBy("region").orderBy(F.desc("revenue"), "product_id")
    rank = F.row_number().over(rank_window)
    return (
        revenue.join(products, "product_id")
        .select(
            "region", rank.alias("rank_no"), "product_id", "product_name", "revenue"
        )
        .where(F.col("rank_no") <= per_region)
    )


def compare_periods(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's monthly, year-to-date and same-month prior-year revenue."""
    monthly = (
        sales.dropna(subset=["sale_date", "total_amount"])
        .join(products, "product_id", "left")
        .groupBy("category", sale_month())
        .agg(sum_money("total_amount").alias("revenue"))
    )
    year = F.year("sale_month")
    month_window = Window.partitionBy("category").orderBy(
        year * 12 + F.month("sale_month")
    )
    ytd_window = Window.partitionBy("category", year).orderBy("sale_month")
    revenue = F.sum("revenue")
    return monthly.select(
        "*",
        revenue.over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("year_to_date"),
        revenue.over(month_window.rangeBetween(-12, -12))
        .cast(MONEY_TOTAL_TYPE)
        .alias("prior_year_revenue"),
    )


def compute_amount_variance(
    sales: DataFrame, products: DataFrame, pack_size: int
) -> DataFrame:
    """Compute each sale's variance from its list amount and the units left after full packs."""
    list_amount = (F.col("quantity") * F.col("price")).cast(_LINE_AMOUNT_TYPE)
    variance = (F.col("total_amount") - list_amount).cast(_LINE_AMOUNT_TYPE)
    return sales.join(products, "product_id", "left").select(
        "sale_id",
        list_amount.alias("list_amount"),
        variance.alias("variance"),
        F.abs(variance).alias("abs_variance"),
        (F.col("quantity") % pack_size).alias("loose_units"),
    )


def build_display_labels(customers: DataFrame) -> DataFrame:
    """Build two labels per customer: one treats null names as empty, the other propagates nulls."""
    id_text = F.col("customer_id").cast("string")
    parts = F.col("first_name"), " ", F.col("last_name"), " #", id_text
    return customers.select(
        "customer_id",
        id_text.alias("id_text"),
        concat_null_as_empty(*parts).alias("lenient_label"),
        concat_or_null(*parts).alias("strict_label"),
    )
