"""Sales data marts for reporting, partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowsmith.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from rowsmith.plans.sales.landing import conform_lines
from rowsmith.plans.sales.reports import (
    combined_totals,
    flatten,
    sale_month,
    sale_totals,
)
from rowsmith.sources.layouts import Monthly, Unsorted
from rowsmith.sources.store import Store, StoredTable

WIDE_SALES = StoredTable(
    "wide_sales",
    "sale_id bigint, sale_date date, product_id bigint, customer_id bigint, quantity int, "
    f"total_amount {MONEY_TYPE}, product_name string, category string, price {MONEY_TYPE}, "
    "first_name string, last_name string, region string",
    Monthly("sale_date"),
)
SUMMARY = StoredTable(
    "summary",
    f"sale_month date, product_id bigint, sale_count bigint, units bigint, revenue {MONEY_TOTAL_TYPE}",
    Monthly("sale_month"),
)
COUNTED_LINES = StoredTable(
    "counted_lines",
    f"line_id bigint, product_id bigint, sale_date date, quantity int, total_amount {MONEY_TYPE}",
    Unsorted("line_id"),
)


def publish_wide_sales(
    store: Store, sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Overwrite the wide sales table with the denormalized star schema and return it."""
    with store.change() as txn:
        return txn.replace(WIDE_SALES, flatten(sales, products, customers))


class MonthlySummary:
    """Stored sales totals per month and product, updated incrementally from the landing table."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def read(self) -> DataFrame:
        return self.store.read(SUMMARY)

    def rebuild(self, sales: DataFrame) -> None:
        """Recompute the summary from a fact table and reset the record of counted lines."""
        with self.store.change() as txn:
            txn.replace(SUMMARY, _aggregate_monthly_sales(sales))
            txn.drop(COUNTED_LINES)

    def refresh(self, landing: DataFrame) -> None:
        """Add uncounted lines with in-range values, rewriting only the affected partitions."""
        with self.store.change() as txn:
            valid_lines = conform_lines(landing).where("fits")
            new_lines = txn.append(
                COUNTED_LINES, txn.unseen(COUNTED_LINES, valid_lines)
            )
            txn.fold(SUMMARY, _aggregate_monthly_sales(new_lines), _combine)


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(sale_month(), "product_id").agg(*sale_totals())


def _combine(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sale_month", "product_id").agg(*combined_totals())
