"""Scalability tests: scan pruning and skew handling when one key has a third of the rows."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsmith.operators.bags import (
    explode_range,
    subtract_small_multiset,
    subtract_rows,
)
from rowsmith.operators.constraints import flag_orphans, orphans
from rowsmith.operators.containment import (
    find_containment_pairs,
    find_maximal_set_candidates,
)
from rowsmith.operators.joins import (
    distinct_after_join,
    join_aggregate,
    join_many_to_many,
    prefilter_join_keys,
)
from rowsmith.operators.numbering import add_ordered_row_numbers, numbers
from rowsmith.operators.slicing import RangeBounds
from rowsmith.operators.windows import RunningSum, apply_distributed_window
from rowsmith.plans.logins.build import generate_logins
from rowsmith.plans.logins.reports import get_logins_at_levels
from rowsmith.plans.sales.reports import flatten
from rowsmith.plans.warehouse.staging import stage_inline
from rowsmith.registry import discover_queries
from tests.helpers import (
    assert_scalable_plan,
    collect_multiset,
    make_df,
    get_physical_plan,
    session_settings,
    collect_tuples,
)

QUERIES = discover_queries()

# Lower the thresholds so a few thousand rows behave like a table far too large to broadcast.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_max_task_row_fraction(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    counts = [count for _, count, _ in collect_tuples(partition_stats_df)]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    with session_settings(spark, SMALL_CLUSTER_CONF):
        yield spark.range(0, 90_000, 1, 16).selectExpr(
            "id", "if(id % 3 = 0, 7, id % 5003) AS key"
        )


def test_builtin_window_fails_scalability_checks(skewed):
    def add_row_numbers(window):
        return skewed.withColumn("n", F.row_number().over(window.orderBy("id")))

    assert get_max_task_row_fraction(add_row_numbers(Window.partitionBy("key"))) > 1 / 3
    with pytest.raises(AssertionError):
        assert_scalable_plan(add_row_numbers(Window))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: apply_distributed_window(
            df, ["key"], ["id"], n=RunningSum(F.lit(1))
        ),
        lambda df: add_ordered_row_numbers(df, ["key", "id"]),
        lambda df: join_aggregate(df, df.groupBy("key").count(), ["key"]),
        lambda df: flag_orphans(
            df,
            prefilter_join_keys(df.selectExpr("id AS key"), df, "key"),
            "key",
            "is_orphan",
        ),
        lambda df: distinct_after_join(orphans(df, df.selectExpr("-id AS key"), "key")),
        lambda df: subtract_rows(
            df.select("key"), df.select("key").limit(9), chunk=1_000
        ),
        lambda df: explode_range(
            df.groupBy("key").count(), F.lit(1), F.col("count"), "n", 999
        ),
    ],
    ids=[
        "window",
        "numbering",
        "aggregate join",
        "key check",
        "orphans",
        "subtraction",
        "ranges",
    ],
)
def test_hot_key_is_distributed_across_tasks(skewed, operator):
    assert get_max_task_row_fraction(operator(skewed)) < 0.2


def test_login_report_handles_account_skew_in_join_and_sort(spark, skewed):
    log_df = skewed.selectExpr(
        "id AS log_id",
        "key AS employee_id",
        "0 AS last_login",
        "'' AS notes",
        "0 AS created_date",
    )
    employees_df = spark.range(5_003).selectExpr(
        "id AS employee_id", "string(id) AS user_name", "20 AS permission_level"
    )
    report_df = get_logins_at_levels(log_df, employees_df, [20])
    partition_ids_df = report_df.select(F.spark_partition_id())
    assert max(collect_multiset(partition_ids_df).values()) < 0.2 * skewed.count()
    assert "skew=true" in get_physical_plan(partition_ids_df)


def test_flatten_uses_skew_joins_for_hot_product_and_null_customers(spark, skewed):
    sales_df = skewed.selectExpr(
        "id", "key AS product_id", "nullif(key, 7) AS customer_id"
    )
    products_df, customers_df = (
        spark.range(5_003).toDF(key) for key in ("product_id", "customer_id")
    )
    wide_df = flatten(sales_df, products_df, customers_df)
    assert len(collect_tuples(wide_df)) == skewed.count()
    assert get_physical_plan(wide_df).count("skew=true") == 2


def test_high_fanout_join_key_is_distributed_across_tasks(skewed):
    df = skewed.where("id < 1500")
    pairs_df = join_many_to_many(
        df, df.toDF("other", "key"), ["key"], pairs_per_task=2_500
    )
    assert get_max_task_row_fraction(pairs_df) < 0.2


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("point_lookup", "EqualTo(employee_id,50)", "created_date"),
        ("login_report", "In(permission_level, [1,20])", "modified_date"),
        (
            "employee_range_lookup",
            "LessThanOrEqual(employee_id,100)",
            "permission_level",
        ),
        (
            "latest_day_logins",
            "GreaterThanOrEqual(last_login,2023-12-31T00:00)",
            "created_date",
        ),
        ("earliest_logins_top_n", "LessThanOrEqual(last_login,2023-0", "created_date"),
        ("recode_reprice", "LessThan(price,50.00)", "product_name"),
        ("index_advice_report", "EqualTo(database_id,1)", "user_seeks"),
        ("daily_query_cost", "EqualTo(event_name,rpc_completed)", "parameter_text"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, pushed, unread
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = "".join(
            re.findall(
                r"PushedFilters: .*", get_physical_plan(QUERIES[name](spark, small_dir))
            )
        )
    assert pushed in scans and unread not in scans


def test_admin_logins_are_filtered_before_aggregation(spark, small_dir):
    plan = get_physical_plan(QUERIES["dormant_admin_accounts"](spark, small_dir))
    assert plan.index("partial_max(last_login") < plan.index("LeftSemi")


def test_inline_staging_distributes_hot_key_without_materializing(spark):
    products_df = spark.range(4_001).selectExpr(
        "7L AS product_id",
        "'' AS product_name",
        "'VHS' AS product_category",
        "9.99 AS price",
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        pairs_df = stage_inline(products_df)
        assert not pairs_df.inputFiles() and get_max_task_row_fraction(pairs_df) < 0.4


def test_large_densely_nested_sets_produce_few_containment_pairs(spark):
    subsets = [
        [*range(11), *(20 + bit for bit in range(9) if mask >> bit & 1)]
        for mask in range(512)
    ]
    sets_df = make_df(
        spark, "grp int, members array<int>", [(1, members) for members in subsets]
    )
    pairs_df = find_containment_pairs(
        sets_df, find_maximal_set_candidates(sets_df, ["grp"]), ["grp"]
    )
    assert collect_multiset(pairs_df.select(F.size("outer.members"))) == {(20,): 512}


def test_subtract_small_multiset_groups_only_matching_rows(spark):
    df = spark.range(100_000).selectExpr("nullif(id % 50000, 0) AS key")
    remaining_df = subtract_small_multiset(
        df, make_df(spark, "key bigint", [(None,), (1,), (1,)])
    )
    assert collect_multiset(remaining_df) == {(None,): 1} | {
        (key,): 2 for key in range(2, 50_000)
    }
    assert re.search(r"BroadcastHashJoin .* LeftAnti", get_physical_plan(remaining_df))


def test_range_bounds_are_not_duplicated_in_query_plan(spark):
    bounds = RangeBounds(F.col("id"), range(1_000_000, 1_050_000))
    labelled_df = bounds.label(spark.range(1_012_345, 1_012_346))
    assert collect_tuples(labelled_df) == [(1_012_345, 12_345)]
    assert str(labelled_df._jdf.queryExecution().analyzed()).count("1034567") == 1


def test_generate_logins_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        generate_logins(numbers(spark, 10**12), 10**9, seed=1)
    )
