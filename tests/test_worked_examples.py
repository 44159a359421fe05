"""Tests that check small reports against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rowsmith.registry import discover_queries
from tests.helpers import collect_multiset, write_tables

MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        row_counts = collect_multiset(
            discover_queries()[name](spark, write_tables(tmp_path, tables))
        )
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_report


def runs(*calls):
    """Build trace events from (query_hash, end_time, minutes) tuples, duplicating the first."""
    events = [
        {
            "event_id": event_id,
            "query_hash": query_hash,
            "ts": end_time,
            "duration_us": minutes * MICROS_PER_MINUTE,
        }
        | {"event_name": "rpc_completed", "database_id": 1}
        for event_id, (query_hash, end_time, minutes) in enumerate(calls)
    ]
    return [*events, events[0]]


def advice(handle, key_cols, include_cols):
    entries = [(col_id, "c", "EQUALITY") for col_id in key_cols] + [
        (col_id, "c", "INCLUDE") for col_id in include_cols
    ]
    return handle, 1, "log", entries


def test_index_payoff_subtracts_write_overhead_from_read_savings(report):
    before = datetime(2024, 1, 15)
    after = datetime(2024, 1, 16)
    reads = [("r", before, 2), ("r", before, 6), ("r", after, 1), ("r", after, 1)]
    trace = runs(*reads, ("w", before, 1), ("w", after, 3), ("new", after, 9))
    catalog = [("r", "select", "log"), ("w", "insert", "log"), ("new", "select", "log")]
    assert report("index_payoff", trace_events=trace, query_catalog=catalog) == {
        ("log", 2, 6.0, -2.0, 4.0)
    }


def test_peak_concurrency_treats_end_time_as_exclusive(report):
    def make_ts(hour, minute=0):
        return datetime(2024, 1, 1, hour, minute)

    # Call intervals: 9:50 to 10:20, 10:05 to 10:10 (two calls), and 10:10 to 11:30.
    trace = runs(
        ("q", make_ts(10, 20), 30),
        *[("q", make_ts(10, 10), 5)] * 2,
        ("q", make_ts(11, 30), 80),
    )
    assert report("peak_concurrency", trace_events=trace) == {
        (1, make_ts(9), 1, 1),
        (1, make_ts(10), 3, 3),
    }


def test_sales_cube_distinguishes_subtotals_from_null_values(report):
    may = date(2023, 5, 1)
    sales = [
        (1, 1, 1, date(2023, 5, 9), 2, Decimal(10)),
        (2, 9, 1, may, None, Decimal(5)),
    ]
    cube = report(
        "sales_cube",
        star_sales=sales,
        star_products=[(1, "p", "VHS")],
        star_customers=[(1, "a", "b", "North")],
    )
    category_totals = [(0, "VHS", 1, 2, 10), (0, None, 1, 0, 5), (2, None, 2, 2, 15)]
    assert cube == {
        (region_bit + category_bit + month_bit, region, category, month, *totals, 1)
        for region_bit, region in [(0, "North"), (4, None)]
        for category_bit, category, *totals in category_totals
        for month_bit, month in [(0, may), (1, None)]
    }


def test_redundant_advice_maps_to_widest_covering_index_with_same_keys(report):
    index_specs = [
        ([1], []),
        ([1], [5]),
        ([1], [5, 6]),
        ([1], [7, 8]),
        ([1], [8]),
        ([2], [5]),
    ]
    advice_rows = [advice(handle, *spec) for handle, spec in enumerate(index_specs)]
    covering_handles = dict(enumerate([2, 2, 2, 3, 3, 5]))
    assert report("redundant_index_advice", index_advice=advice_rows) == {
        (handle, covering_handle, covering_handle != handle)
        for handle, covering_handle in covering_handles.items()
    }


def test_greedy_selection_picks_unrequested_index_with_highest_coverage(report):
    advice_rows = [
        advice(1, [1], []),
        advice(2, [2], []),
        advice(3, [1], [2]),
        advice(4, [3], []),
    ]
    groups = [(1, 1, 4), (2, 2, 3), (3, 3, 0), (4, 4, 6)]
    assert report(
        "greedy_index_selection", index_advice=advice_rows, index_groups=groups
    ) == {
        (1, "log", 1, 3, 7),
        (1, "log", 2, 4, 6),
    }
