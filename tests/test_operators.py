"""Compare the reusable operators with brute-force results on small edge case inputs."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.ancestry import AncestorIndex
from rowsmith.operators.bags import multiset_difference, multisets_equal, subtract_rows
from rowsmith.operators.containment import find_containment_pairs
from rowsmith.operators.gaps import find_gaps
from rowsmith.operators.joins import cross_join_axes, join_many_to_many
from rowsmith.operators.limits import distributed_limit, top_k_distinct
from rowsmith.operators.numbering import (
    add_unordered_row_numbers,
    add_ordered_row_numbers,
    numbers,
)
from rowsmith.operators.slicing import SLICE_COLUMN, RangeBounds, sample_range_bounds
from rowsmith.operators.windows import (
    GroupSum,
    Lag,
    RunningSum,
    apply_distributed_window,
)
from tests.helpers import collect_multiset, make_df, collect_tuples


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("points", [[], [4], [7, 2, 2], list(range(0, 40, 3))])
def test_range_partition_id_equals_number_of_bounds_below_key(spark, points):
    df = spark.range(-1, 42)
    bounds = RangeBounds(F.col("id"), points)
    expected = [(key, sum(point < key for point in points)) for key in range(-1, 42)]
    assert collect_tuples(bounds.label(df).select("id", SLICE_COLUMN)) == expected
    membership_df = df.select(*(bounds.holds(index) for index in range(bounds.slices)))
    assert collect_tuples(membership_df) == [
        tuple(i == partition_id for i in range(bounds.slices))
        for _, partition_id in expected
    ]


def test_range_bounds_balance_partitions_with_skewed_key(spark):
    df = spark.range(80_000).selectExpr("if(id % 2 = 0, 7, id % 100) AS key", "id")
    sizes = sample_range_bounds(df, ["key", "id"], 80_000).sizes(df)
    assert sum(sizes) == 80_000 and max(sizes) < 1.5 * 80_000 / len(sizes)


def test_numbers_supports_values_beyond_32_bits(spark):
    assert collect_tuples(numbers(spark, 2**33).limit(2)) == [(1,), (2,)]
    assert numbers(spark, 2**33).tail(1)[0].number == 2**33


def test_ordered_row_numbers_sort_nulls_first(spark):
    rng = Random(1)
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(9999, 12, 31),
    ]
    strings = [None, "", 'quo"te', "Ａ", "\U0001f511"]
    rows = [(rng.choice(timestamps), rng.choice(strings), key) for key in range(400)]
    source_df = make_df(
        spark, "at timestamp_ntz, text string, id bigint", rows
    ).repartition(5)
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(rows, key=nulls_first), 1)
    ]
    assert collect_multiset(
        add_ordered_row_numbers(source_df, ["at", "text", "id"])
    ) == Counter(expected)


def test_unordered_row_numbers_are_consecutive_with_empty_partitions_and_duplicates(
    spark,
):
    source_df = spark.range(0, 1_000, 1, 10).where(
        "id >= 200 AND id NOT BETWEEN 450 AND 720"
    )
    numbered_rows = collect_tuples(
        add_unordered_row_numbers(source_df.selectExpr("id % 3 AS value"))
    )
    assert sorted(row_number for _, row_number in numbered_rows) == list(
        range(1, source_df.count() + 1)
    )
    assert Counter((value,) for value, _ in numbered_rows) == collect_multiset(
        source_df.selectExpr("id % 3")
    )


@pytest.mark.parametrize(
    "keys", [["hot"], [None], ["hot"] * 6 + [None, None, "a", "b", ""]]
)
def test_distributed_window_matches_standard_window(spark, keys):
    rng = Random(2)
    rows = [
        (rng.choice(keys), row_id, rng.choice([None, -3, 5, 2**40]))
        for row_id in range(500)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = Counter()
    for group in groups.values():
        running_sums = list(accumulate(row[2] or 0 for row in group))
        lag_values = [None, *(row[2] for row in group)]
        expected.update(
            (*row, *rest, running_sums[-1])
            for row, *rest in zip(group, running_sums, lag_values)
        )
    value_col = F.col("value")
    result_df = apply_distributed_window(
        make_df(spark, "key string, id bigint, value bigint", rows).repartition(3),
        ["key"],
        ["id"],
        running=RunningSum(value_col),
        previous=Lag(value_col),
        total=GroupSum(value_col),
    )
    assert collect_multiset(result_df) == expected


@pytest.mark.parametrize("wanted", [0, 1, 26, 27, 99, 100, 101])
def test_distributed_limit_breaks_ties_at_cutoff(spark, monkeypatch, wanted):
    monkeypatch.setattr("rowsmith.operators.limits.MAX_SORTED_KEYS", 10)
    rows = [(None if key % 9 == 0 else key % 2, key) for key in range(100)]
    result_df = distributed_limit(
        make_df(spark, "rank int, id bigint", rows), ["rank", "id"], wanted
    )
    assert collect_multiset(result_df) == Counter(
        sorted(rows, key=nulls_first)[:wanted]
    )


@pytest.mark.parametrize(
    "key",
    [
        "1234567890123456.00 + id * 0.01",
        "timestamp_micros(id)",
        "0.1D * id",
        "string(id)",
    ],
)
def test_distributed_limit_preserves_sort_key_precision(spark, key):
    df = spark.range(10).selectExpr("id", f"{key} AS key")
    assert sorted(collect_tuples(distributed_limit(df, ["key"], 4).select("id"))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("copies", [1, 500])
def test_top_k_distinct_ignores_duplicates(spark, copies):
    rows = [(99, 0)] * copies + [(key // 10, key) for key in range(1, 60)]
    result_df = top_k_distinct(
        make_df(spark, "size int, id int", rows), "size", F.col("id"), 3
    )
    assert collect_tuples(result_df) == [(99, 0), (5, 50), (5, 51)]


@pytest.mark.parametrize("pairs_per_task", [9, 10_000])
def test_many_to_many_join_returns_all_matching_pairs(spark, pairs_per_task):
    left_rows = [(1, value % 5) for value in range(20)] + [(2, 0), (3, 0), (None, 0)]
    right_rows = [(1, value % 4) for value in range(11)] + [
        (2, 7),
        (2, 7),
        (4, 0),
        (None, 0),
    ]
    input_dfs = make_df(spark, "key int, a int", left_rows), make_df(
        spark, "key int, b int", right_rows
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    ]
    assert collect_multiset(
        join_many_to_many(*input_dfs, ["key"], pairs_per_task)
    ) == Counter(expected)


def test_cross_join_axes_returns_cartesian_product(spark):
    axis_dfs = [
        spark.range(size).toDF(name) for name, size in {"a": 30, "b": 1, "c": 4}.items()
    ]
    assert collect_multiset(cross_join_axes(*axis_dfs)) == Counter(
        product(range(30), range(1), range(4))
    )


def test_multiset_operations_count_duplicates_and_nulls(spark):
    schema = "a int, b string"
    left_rows = [(1, None)] * 25 + [(None, "1")] * 10 + [(2, "")] * 4 + [(3, "x")]
    right_rows = [(1, None)] * 2 + [(2, None), (3, "x"), (3, "x")]
    left_df = make_df(spark, schema, left_rows)
    right_df = make_df(spark, schema, right_rows)
    assert collect_multiset(subtract_rows(left_df, right_df, chunk=5)) == Counter(
        left_rows
    ) - Counter(right_rows)
    assert (3, "x", -1) in collect_tuples(multiset_difference(left_df, right_df))
    assert multisets_equal(left_df, make_df(spark, schema, reversed(left_rows)))
    assert not multisets_equal(
        left_df, make_df(spark, schema, [*left_rows[2:], (2, ""), (2, "")])
    )


def test_find_gaps_at_bitmap_word_boundaries_and_bigint_limits(spark):
    ids_by_group = {
        "dense": [*range(-130, 200), 256, 319, 320, *range(448, 512), 512, 512, None],
        "low": [-(2**63), -(2**63) + 2, -5],
        "high": [0, 2**63 - 3, 2**63 - 1],
        "single": [9],
    }
    rows = [(name, key) for name, ids in ids_by_group.items() for key in ids]
    df = make_df(spark, "name string, id bigint", rows)
    expected = []
    for name, ids in ids_by_group.items():
        ids = sorted(set(ids) - {None})
        expected += [
            (name, a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b > a + 1
        ]
    assert collect_multiset(find_gaps(df, ["name"], "id")) == Counter(expected)


@pytest.mark.parametrize("max_narrow", [0, 3, 10])
def test_containment_pairs_match_brute_force_for_both_strategies(spark, max_narrow):
    rng = Random(3)
    sets = {
        (
            rng.randint(1, 2),
            frozenset(rng.sample([*range(-2, 6), 62, 64], rng.randint(0, 7))),
        )
        for _ in range(90)
    }
    rows = [(group, sorted(members), key) for key, (group, members) in enumerate(sets)]
    source_df = make_df(spark, "grp int, members array<int>, id int", rows)
    result_df = find_containment_pairs(
        source_df, source_df, ["grp"], max_narrow
    ).select("inner.id", "outer.id")
    expected = [
        (a[2], b[2]) for a in rows for b in rows if a[0] == b[0] and {*a[1]} <= {*b[1]}
    ]
    assert collect_multiset(result_df) == Counter(expected)


def build_chain_parent_map(nodes):
    return dict(zip(nodes[1:], nodes))


@pytest.mark.parametrize(
    "parents",
    [
        {1: None, 2: 77},
        {1: 1, 2: 3, 3: 2},
        {0: None} | build_chain_parent_map(range(4)),
        {0: None} | build_chain_parent_map(range(150)),
        {0: None} | build_chain_parent_map(range(17)) | {20: 8, 21: 8, 22: 21},
        build_chain_parent_map([999, *range(12)])
        | build_chain_parent_map([30, 31, 32, 30])
        | build_chain_parent_map([31, *range(40, 60)]),
    ],
)
def test_ancestor_index_matches_naive_parent_traversal(spark, parents):
    weights = {node: None if node % 5 == 0 else node for node in parents}
    roots, totals = {}, {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            roots[node] = (path[-1], len(path) - 1, parents[path[-1]] is None)
            for ancestor in path:
                count, total = totals.get(ancestor, (-1, 0))
                totals[ancestor] = (count + 1, total + (weights[node] or 0))
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    ancestor_index = AncestorIndex.of(
        make_df(spark, "node bigint, parent bigint, weight bigint", rows)
    )
    assert collect_multiset(ancestor_index.roots()) == Counter(
        (node, *rest) for node, rest in roots.items()
    )
    assert collect_multiset(ancestor_index.subtree_totals()) == Counter(
        (node, *rest) for node, rest in totals.items()
    )
    assert collect_multiset(ancestor_index.endless()) == Counter(
        (node,) for node in parents if node not in roots
    )
