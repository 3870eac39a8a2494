import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from lagline.functions import arrays, numbers, text
from lagline.functions.times import TimeGranularity, week_start_date, epoch_week
from lagline.session import create_small_df


@pytest.fixture
def applied(spark):
    def apply(column_fn, data_type, values):
        df = create_small_df(spark, [(value,) for value in values], f"v {data_type}")
        return df.select(column_fn(col("v"))).toArrow()[0].to_pylist()

    return apply


def test_time_buckets_ignore_session_time_zone(applied):
    timestamps = [
        datetime(2019, 3, 31, 1, 59, 59),
        datetime(1969, 12, 31, 23, 0, 1),
        None,
    ]
    expected_hours = [datetime(2019, 3, 31, 1), datetime(1969, 12, 31, 23), None]
    assert (
        applied(TimeGranularity.HOUR.floor, "timestamp_ntz", timestamps)
        == expected_hours
    )
    assert applied(TimeGranularity.DAY.floor, "timestamp_ntz", timestamps) == [
        date(2019, 3, 31),
        date(1969, 12, 31),
        None,
    ]
    assert applied(TimeGranularity.HOUR.key, "timestamp_ntz", timestamps) == [
        "2019-03-31 01",
        "1969-12-31 23",
        None,
    ]
    assert applied(TimeGranularity.DAY.key, "timestamp_ntz", timestamps) == [
        "2019-03-31",
        "1969-12-31",
        None,
    ]


def test_weeks_run_from_monday_to_sunday(applied):
    days = [date(2019, 11, 3), date(2019, 11, 4), date(1969, 12, 28)]
    week_starts = applied(lambda day: week_start_date(epoch_week(day)), "date", days)
    assert week_starts == [date(2019, 10, 28), date(2019, 11, 4), date(1969, 12, 22)]


def test_rounding_matches_numpy(applied):
    values = [1.015, 2.675, 0.125, 0.375, -0.125, 41.0]
    assert applied(
        lambda value: numbers.round_half_even(value, 2), "double", values
    ) == list(np.round(values, 2))


def test_percentages_round_exact_quotient_half_to_even(applied):
    pairs = [
        (1, 32),
        (31, 32),
        (2, 3),
        (201, 20_000),
        (203, 20_000),
        (10**12 + 1, 32 * 10**12),
        (5, 5),
        (0, 0),
    ]
    expected = [
        float(round(Fraction(100 * count, total), 2)) if total else None
        for count, total in pairs
    ]
    assert (
        applied(
            lambda pair: numbers.rounded_percentage(pair[0], pair[1]),
            "array<bigint>",
            pairs,
        )
        == expected
    )


def test_nan_and_infinite_values_become_null(applied):
    assert applied(
        numbers.finite_or_null, "double", [1.0, math.nan, math.inf, -math.inf]
    ) == [1.0, None, None, None]
    assert applied(numbers.nan_to_null, "double", [math.nan, math.inf]) == [
        None,
        math.inf,
    ]
    assert applied(numbers.log2_transform, "double", [8.0, 0.0]) == [3.0, None]
    assert applied(
        lambda value: numbers.log2_transform(value, offset=1), "double", [0.0]
    ) == [0.0]


def test_first_match_returns_leftmost_match(applied):
    texts = ["EN101-2 (N14)", "x", "", None]
    assert applied(
        lambda value: text.first_match(value, "N[0-9]+"), "string", texts
    ) == ["N101", None, None, None]


def test_plain_decimal_avoids_scientific_notation(applied):
    assert applied(text.plain_decimal, "double", [0.0, 0.25, 1e-5, 1e8]) == [
        "0.0",
        "0.25",
        "0.00001",
        "100000000.0",
    ]


def test_splits_window_into_equal_subsequences(applied):
    assert applied(
        lambda x: arrays.split_into_subsequences(x, 4, 2), "array<int>", [[1, 2, 3, 4]]
    ) == [[[1, 2], [3, 4]]]
    with pytest.raises(ValueError, match="equal pieces"):
        arrays.split_into_subsequences("x", 5, 2)


def test_softmax_does_not_overflow_and_argmax_breaks_ties_by_lowest_index(applied):
    logits = [[1000.0, -1000.0, 1000.0], [0.0, math.log(3), -math.inf]]
    np.testing.assert_allclose(
        applied(arrays.softmax, "array<double>", logits),
        [[0.5, 0, 0.5], [0.25, 0.75, 0]],
    )
    assert applied(arrays.argmax, "array<double>", logits) == [0, 1]
