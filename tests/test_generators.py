"""Test the schemas, row counts, distributions and reproducibility of generated tables."""

import re
from bisect import bisect_right
from collections import Counter
from datetime import date, datetime
from itertools import product
from math import sqrt
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.numbering import numbers
from rowsmith.plans.logins import build as logins
from rowsmith.plans.sales import build as sales
from rowsmith.plans.warehouse import build as warehouse
from rowsmith.registry import discover_queries
from rowsmith.sources.inputs import read_input
from tests.helpers import collect_multiset, collect_tuples

QUERIES = discover_queries()
LOAD_TIME = datetime(2024, 2, 1)
CATEGORIES = {1: "Video Games", 2: "Sports Cards", 0: "VHS"}
AMOUNTS = [multiple * base for multiple, base in product(range(1, 6), range(10, 100))]


def assert_distribution_matches(sample, population):
    """Assert that all values are in the population and CDFs agree within 3 / sqrt(sample size)."""
    sample = sorted(sample)
    population = sorted(population)
    assert set(sample) <= set(population)
    for value in set(population):
        sample_cdf = bisect_right(sample, value) / len(sample)
        population_cdf = bisect_right(population, value) / len(population)
        assert abs(sample_cdf - population_cdf) <= 3 / sqrt(len(sample))


def generate_and_validate_rows(spark, input_dir, query_name, table_name):
    """Run a generator query and return its sorted rows.

    Assert that the schema matches the reference table and keys run from 1 to its row count.
    """
    result_df = QUERIES[query_name](spark, input_dir)
    reference_df = read_input(spark, input_dir, table_name)
    assert result_df.dtypes == reference_df.dtypes
    rows = sorted(result_df.collect())
    assert [row[0] for row in rows] == list(range(1, reference_df.count() + 1))
    return rows


def test_generate_employees(spark, sample_dir):
    rows = generate_and_validate_rows(spark, sample_dir, "gen_employees", "employees")
    names = [row.user_name.split(".") for row in rows]
    for part_index, lengths in enumerate([range(6, 9), range(7, 11)]):
        parts = [name[part_index] for name in names]
        assert all(part in ascii_lowercase * 2 for part in parts)
        initials_and_lengths = [(part[0], len(part)) for part in parts]
        assert_distribution_matches(
            initials_and_lengths, product(ascii_lowercase, lengths)
        )
    assert [row.employee_id for row in rows if row.permission_level == 1] == [1000]
    assert_distribution_matches(
        [row.permission_level for row in rows[:-1]], range(2, 21)
    )
    assert {(row.created_date, row.modified_date) for row in rows} == {
        (LOAD_TIME, None)
    }


@pytest.mark.parametrize("name", ["gen_login_log", "login_database_build"])
def test_generate_logins(spark, sample_dir, name):
    rows = generate_and_validate_rows(spark, sample_dir, name, "employee_log")
    assert_distribution_matches([row.employee_id for row in rows], range(2, 1001))
    day_offsets = [
        (row.last_login - datetime(2000, 1, 1)).total_seconds() / 86_400 for row in rows
    ]
    assert_distribution_matches(day_offsets, range(3651))
    assert all((row.notes is not None) == (row.log_id % 25 == 0) for row in rows)
    suffixes = [(ascii_lowercase * 2)[start:] for start in range(26)]
    assert_distribution_matches([row.notes for row in rows if row.notes], suffixes)
    assert {(row.created_date, row.modified_date) for row in rows} == {
        (LOAD_TIME, None)
    }


def test_generate_logins_at_full_scale(spark):
    log_df = logins.generate_logins(numbers(spark, 3_000_000), 10_000, seed=1)
    stats_df = log_df.agg(
        F.count_if(F.col("employee_id") == 1),
        F.count("notes"),
        F.max("employee_id"),
        F.min("last_login"),
        F.max("last_login"),
    )
    assert collect_tuples(stats_df) == [
        (30, 120_000, 10_000, datetime(2000, 1, 1), datetime(2009, 12, 29))
    ]


def test_single_employee_is_assigned_all_logins(spark):
    log_df = logins.generate_logins(numbers(spark, 50), 1, seed=1)
    assert collect_multiset(log_df.select("employee_id")) == {(1,): 50}


@pytest.mark.parametrize("name", ["gen_warehouse_products", "warehouse_build"])
def test_generate_warehouse_products(spark, sample_dir, name):
    rows = generate_and_validate_rows(spark, sample_dir, name, "warehouse_products")
    assert all(row[1:3] == (f"Product{row[0]}", CATEGORIES[row[0] % 3]) for row in rows)
    assert_distribution_matches([row.price for row in rows], AMOUNTS)


def test_generate_star_products(spark, sample_dir):
    rows = generate_and_validate_rows(
        spark, sample_dir, "gen_star_products", "star_products"
    )
    assert all(
        row[1:3] == (f"Product {row[0]}", CATEGORIES[row[0] % 3]) for row in rows
    )
    assert_distribution_matches([row.price * 100 for row in rows], range(1_000, 11_001))


@pytest.mark.parametrize("name", ["gen_star_sales", "star_schema_build"])
def test_generate_sales(spark, sample_dir, name):
    rows = generate_and_validate_rows(spark, sample_dir, name, "star_sales")
    assert_distribution_matches([row.product_id for row in rows], range(1, 601))
    assert_distribution_matches([row.customer_id for row in rows], range(1, 1001))
    assert_distribution_matches(
        [(date(2024, 2, 1) - row.sale_date).days for row in rows], range(365)
    )
    assert_distribution_matches([row.quantity for row in rows], range(1, 6))
    for quantity in range(1, 6):
        amounts = [row.total_amount for row in rows if row.quantity == quantity]
        assert_distribution_matches(amounts, AMOUNTS)


@pytest.mark.parametrize(
    "name", ["login_database_build", "warehouse_build", "star_schema_build"]
)
def test_builds_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "generate",
    [
        logins.generate_employees,
        lambda numbers_df, seed: logins.generate_logins(numbers_df, 90, seed),
        warehouse.generate_products,
        sales.generate_products,
        lambda numbers_df, seed: sales.generate_sales(
            numbers_df, 7, 9, seed, LOAD_TIME
        ),
    ],
)
def test_generated_rows_depend_on_seed_not_partitioning(spark, generate):
    numbers_df = spark.range(2**32 - 200, 2**32 + 200, 1, 1).toDF("number")
    rows = collect_multiset(generate(numbers_df, 5))
    assert collect_multiset(generate(numbers_df.repartition(7), 5)) == rows
    assert collect_multiset(generate(numbers_df, 6)) != rows


def test_synthetic_log_matches_source_distributions(spark, any_dir):
    source_rows = read_input(spark, any_dir, "employee_log").collect()
    synthetic_rows = sorted(
        QUERIES["gen_lookalike_login_log"](spark, any_dir).collect()
    )
    assert [row.log_id for row in synthetic_rows] == list(
        range(1, len(source_rows) + 1)
    )
    for get_feature in (
        lambda row: row.employee_id,
        lambda row: row.last_login.date() if row.last_login else date.min,
        lambda row: -1 if row.notes is None else len(row.notes),
    ):
        assert_distribution_matches(
            map(get_feature, synthetic_rows), map(get_feature, source_rows)
        )
    assert all(
        (ascii_lowercase * 99).startswith(row.notes or "") for row in synthetic_rows
    )
    assert all(
        row.last_login.time() == datetime.min.time()
        for row in synthetic_rows
        if row.last_login
    )


def test_synthetic_log_is_independent_of_partitioning(spark, awkward_dir):
    log_df = read_input(spark, awkward_dir, "employee_log")
    synthetic_dfs = [
        logins.generate_logins_like(df, 900, 3)
        for df in (log_df, log_df.repartition(5))
    ]
    assert collect_multiset(synthetic_dfs[0]) == collect_multiset(synthetic_dfs[1])


def test_uuids_are_unique_for_duplicate_rows(spark, awkward_dir):
    rows = collect_tuples(QUERIES["row_uuid"](spark, awkward_dir))
    assert len({row[0] for row in rows}) == len(rows)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row[0])
        for row in rows
    )
    products_df = read_input(spark, awkward_dir, "warehouse_products")
    assert Counter(row[1:] for row in rows) == collect_multiset(products_df)
