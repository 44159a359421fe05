"""Tests for sales table loads: quarantine, idempotency and failure recovery."""

from datetime import date, datetime
from decimal import Decimal

from rowsmith.plans.sales import queries
from rowsmith.plans.sales.dimension import DIMENSION, ProductDimension
from rowsmith.plans.sales.landing import PRODUCT_COPY, SalesFacts
from rowsmith.plans.sales.marts import SUMMARY, WIDE_SALES, MonthlySummary
from rowsmith.sources.inputs import read_input
from rowsmith.sources.store import Store
from tests.helpers import (
    collect_multiset,
    make_df,
    stopped_before_publishing,
    collect_tuples,
)


def test_batch_load_is_atomic_idempotent_and_retryable_after_rejection(spark):
    def load(*product_ids):
        products_df = make_df(spark, "star_products", zip(product_ids))
        loaded_df = facts.load_batches(
            landing_df, products_df, make_df(spark, "star_customers", [])
        )
        return sorted(collect_tuples(loaded_df.select("sale_id", "line_id")))

    lines = [
        (1, 10, 1),
        (2, 20, 1),
        (3, 20, 2),
        (4, 10, None),
        (5, 30, 1, 9, None, 2**31),
    ]
    landing_df, facts = make_df(spark, "sale_landing", lines), SalesFacts(Store(spark))
    with stopped_before_publishing():
        load(1)
    assert facts.read().count() == 0
    assert load(1) == [(1, 1), (2, 4)]
    assert load(1) == []
    assert sorted(
        collect_tuples(facts.quarantine().select("line_id", "violations"))
    ) == [
        (2, []),
        (3, ["unknown_product"]),
        (5, ["quantity_out_of_range", "unknown_customer"]),
    ]
    assert load(1, 2) == [(3, 2), (4, 3)]
    assert facts.read().count() == 4
    assert collect_tuples(facts.quarantine().select("line_id")) == [(5,)]

    landing_df = make_df(spark, "sale_landing", [*lines, (6, 10, 1)])
    assert load(1, 2) == []
    assert facts.quarantine().where("line_id = 6").first().violations == [
        "batch_already_loaded"
    ]


def test_quarantine_release_is_idempotent_and_retains_only_permanent_violations(
    spark, awkward_dir
):
    facts = SalesFacts(Store(spark))
    first_run = queries.sales_quarantine_release(
        spark, awkward_dir, facts.store.path
    ).collect()
    expected_sales = collect_multiset(facts.read())
    second_run = queries.sales_quarantine_release(
        spark, awkward_dir, facts.store.path
    ).collect()
    quarantined_ids = {row.line_id for row in first_run if row.in_quarantine}
    assert {row.line_id for row in second_run} == quarantined_ids and 0 < len(
        quarantined_ids
    ) < len(first_run)
    assert collect_multiset(facts.read()) == expected_sales
    violations = {
        rule for row in facts.quarantine().collect() for rule in row.violations
    }
    assert all(rule.endswith("out_of_range") for rule in violations)
    assert set(
        collect_multiset(facts.store.read(PRODUCT_COPY).select("product_id")).values()
    ) == {1}


def test_product_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = queries.product_dimension_upsert(spark, awkward_dir, str(tmp_path))
    dimension = ProductDimension(Store(spark, str(tmp_path)))
    files = dimension.store.current().parts(DIMENSION)
    second_df = queries.product_dimension_upsert(spark, awkward_dir, str(tmp_path))
    assert (
        collect_multiset(second_df.drop("outcome"))
        == collect_multiset(first_df.drop("outcome"))
        == collect_multiset(dimension.read())
    )
    assert set(collect_multiset(second_df.select("outcome"))) == {("unchanged",)}
    assert dimension.store.current().parts(DIMENSION) == files
    null_id_df = read_input(spark, awkward_dir, "warehouse_products").where(
        "product_id IS NULL"
    )
    assert collect_multiset(dimension.set_aside()) == collect_multiset(null_id_df)


def test_refresh_rewrites_only_affected_months_and_counts_each_line_once(spark):
    sale_dates = [date(2023, 11, 5), date(2023, 12, 5), None]
    summary = MonthlySummary(Store(spark))
    summary.rebuild(
        make_df(
            spark,
            "star_sales",
            [(0, 7, 1, sale_date, 1, Decimal(10)) for sale_date in sale_dates],
        )
    )
    parts_before = set(summary.store.current().parts(SUMMARY))
    late_line = (1, 1, 7, 1, datetime(2023, 12, 31), 2, Decimal("0.005"))
    landing_df = make_df(spark, "sale_landing", [late_line])
    with stopped_before_publishing():
        summary.refresh(landing_df)
    summary.refresh(landing_df)
    summary.refresh(landing_df)
    [replaced_part] = parts_before - set(summary.store.current().parts(SUMMARY))
    assert "month=2023-12-01" in replaced_part.path
    assert collect_multiset(summary.read()) == {
        (date(2023, 11, 1), 7, 1, 1, Decimal("10.00")): 1,
        (date(2023, 12, 1), 7, 2, 3, Decimal("10.01")): 1,
        (None, 7, 1, 1, Decimal("10.00")): 1,
    }


def test_rerun_overwrites_wide_table(spark, small_dir, awkward_dir, tmp_path):
    queries.sales_wide_table(spark, small_dir, str(tmp_path))
    latest_df = queries.sales_wide_table(spark, awkward_dir, str(tmp_path))
    assert collect_multiset(
        Store(spark, str(tmp_path)).read(WIDE_SALES)
    ) == collect_multiset(latest_df)
