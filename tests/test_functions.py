"""Test column expressions against known values and plain Python equivalents."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.functions import dates, history, numbers
from creditloom.operators.quality import cast_booleans_to_int, numeric_columns
from creditloom.plans.features import account_row_features
from creditloom.sources.small import create_small_table


def apply_column_function(spark, function, values, value_type="string") -> list:
    df = create_small_table(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0000000019", max_size=20), min_size=30, max_size=60))
def test_histories_decode_and_round_trip_through_text(spark, texts):
    expected = [
        [int(text[i : i + 3]) for i in range(0, len(text), 3)] for text in texts
    ]
    assert apply_column_function(spark, history.decode_history, texts) == expected
    assert apply_column_function(spark, history.history_months, texts) == [
        len(delays) for delays in expected
    ]
    serialized = apply_column_function(
        spark, history.history_to_text, expected, "array<int>"
    )
    assert serialized == [str(delays) for delays in expected]
    assert (
        apply_column_function(spark, history.history_from_text, serialized) == expected
    )


def test_long_history_is_decoded_without_truncation(spark):
    (delays,) = apply_column_function(
        spark, history.decode_history, ["000" * 200_000 + "015" * 50_000 + "7"]
    )
    assert delays == [0] * 200_000 + [15] * 50_000 + [7]


def test_history_from_text_does_not_execute_code(spark):
    # Synthetic code injection payloads.
    payloads = ["__import__('os')", "[1 + 1]", None]
    assert apply_column_function(spark, history.history_from_text, payloads) == [
        None,
        None,
        None,
    ]


def test_date_validation_requires_valid_iso_dates(spark):
    valid = ["2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10", None]
    invalid = [
        "2019-02-29",
        "0000-01-01",
        "2020-1-01",
        "2020-01-01T",
        "２０２０-01-01",
        "",
    ]
    actual = apply_column_function(spark, dates.is_unreadable_date, valid + invalid)
    assert actual == [False] * len(valid) + [True] * len(invalid)


def test_bins_are_exact_at_every_edge(spark):
    edges = [float(f"{digit}e{power}") for power in range(308) for digit in (1, 2, 5)]
    just_below = [math.nextafter(edge, 0) for edge in edges]
    actual = apply_column_function(
        spark, numbers.one_two_five_floor, [*edges, *just_below, 1.79e308], "double"
    )
    assert actual == [*edges, 0.0, *edges[:-1], 1e308]


def test_seeded_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(20_000).select(
        numbers.seeded_uniform(1, "a", "id").alias("a"),
        numbers.seeded_uniform(1, "b", "id").alias("b"),
    )
    low, high, mean, corr = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(corr) < 0.03


def test_booleans_are_numeric_after_cast(spark):
    df = create_small_table(
        spark, [("a", True, 1.5)], "text string, truth boolean, amount double"
    )
    assert numeric_columns(df) == ["amount"]
    assert numeric_columns(cast_booleans_to_int(df)) == ["truth", "amount"]
    assert cast_booleans_to_int(df).first().truth == 1
