"""Edge case tests for column expressions."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import money, text, times
from rowsmith.functions.hashing import DeterministicRandom, checksum
from tests.helpers import make_df, collect_tuples

# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 1)


def evaluate(spark, *columns):
    return list(collect_tuples(spark.range(1).select(*columns))[0])


def test_concat_null_handling(spark):
    parts = "a", F.lit(None), F.lit(-7)
    concatenated = (
        text.concat_null_as_empty(*parts),
        text.concat_or_null(*parts),
        text.concat_or_null("a", parts[2]),
    )
    assert evaluate(spark, *concatenated) == ["a-7", None, "a-7"]


def test_quote_and_replace_treat_regex_characters_as_literals(spark):
    name = F.lit("a]b.[c")
    quoted = text.bracket_quote(name)
    replaced = text.replace_text(name, ".", "$1")
    assert evaluate(spark, quoted, replaced) == ["[a]]b.[c]", "a]b$1[c"]


def test_case_insensitive_equality_ignores_only_case(spark):
    values = ["My.Db é", "MY.DB É", "myxdb é", "my.db é\n", " my.db é", None]
    matches = [text.equals_ignoring_case(F.lit(value), "my.db é") for value in values]
    assert evaluate(spark, *matches) == [True, True, False, False, False, None]


def test_alphabet_sequence_wraps_around(spark):
    cases = [(1, 0), (25, 4), (26, 28), (1, None)]
    sequences = [
        text.alphabet_sequence(F.lit(start), F.lit(length)) for start, length in cases
    ]
    assert evaluate(spark, *sequences) == [
        "",
        "yzab",
        "zabcdefghijklmnopqrstuvwxyza",
        None,
    ]


def test_cycle_labels_is_one_based(spark):
    labels = [
        text.cycle_labels(F.lit(number), "abc") for number in (1, 2, 3, 4, 3 * 2**40)
    ]
    assert evaluate(spark, *labels) == ["a", "b", "c", "a", "c"]


def test_map_labels_uses_default_for_null_and_unmapped_values(spark):
    mapped = [
        text.map_labels(F.lit(value), {"a": "x"}, "other") for value in ("a", "A", None)
    ]
    assert evaluate(spark, *mapped, text.map_labels(F.lit("b"), {})) == [
        "x",
        "other",
        "other",
        None,
    ]


def test_money_rounds_half_away_from_zero(spark):
    scaled = [
        money.multiply_money(F.lit(Decimal(price)), Decimal("1.10"))
        for price in ("12.35", "-12.35")
    ]
    results = evaluate(spark, *scaled, money.to_money(F.lit(109.996)))
    assert list(map(str, results)) == ["13.59", "-13.59", "110.00"]
    with pytest.raises(TypeError):
        money.multiply_money(F.lit(1), 1.1)


def test_add_days_truncates_fractional_days_and_preserves_time_of_day(spark):
    shifted = [
        times.add_days(times.timestamp_literal(DST_GAP_TIMESTAMP), F.lit(days))
        for days in (2.9, -2.9)
    ]
    assert evaluate(spark, *shifted) == [
        DST_GAP_TIMESTAMP + timedelta(days) for days in (2, -2)
    ]


@pytest.mark.parametrize(
    "moment", [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59), datetime.max]
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, moment):
    timestamp_col = times.timestamp_literal(moment)
    epoch_micros = times.epoch_micros(timestamp_col)
    exprs = (
        epoch_micros,
        times.from_epoch_micros(epoch_micros),
        times.floor_time(timestamp_col, timedelta(hours=1)),
    )
    hour_start = moment.replace(minute=0, second=0, microsecond=0)
    assert evaluate(spark, *exprs) == [
        times.micros(moment - times.EPOCH),
        moment,
        hour_start,
    ]


def test_checksum_distinguishes_nulls_and_column_boundaries(spark):
    rows = list(product([None, "", "a", "b", "ab"], repeat=2))
    checksums = collect_tuples(
        make_df(spark, "x string, y string", rows * 2).select(checksum("x", "y"))
    )
    assert checksums[: len(rows)] == checksums[len(rows) :]
    assert len(set(checksums)) == len(rows)


def test_random_values_span_their_range_and_are_uncorrelated(spark):
    rng = DeterministicRandom(1, F.col("id"))
    uniform_col = rng.unit("a")
    int_col = rng.integer("b", -2, 3)
    other_cols = (
        int_col,
        DeterministicRandom(2, F.col("id")).unit("a"),
        DeterministicRandom(1, F.col("id") + 1).unit("a"),
    )
    range_aggs = (
        F.min(int_col),
        F.max(int_col),
        F.min(uniform_col) >= 0,
        F.max(uniform_col) < 1,
    )
    [stats] = collect_tuples(
        spark.range(200_000).agg(
            *range_aggs, *(F.corr(uniform_col, other) for other in other_cols)
        )
    )
    assert stats[:4] == (-2, 3, True, True)
    assert stats[4:] == pytest.approx((0, 0, 0), abs=0.01)
    with pytest.raises(ValueError):
        rng.integer("c", 1, 0)
