"""Test column expressions against plain Python on string and numeric edge cases."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillscope.functions import dates, labels, money, text
from tillscope.support.frames import create_small_dataframe

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
date_like_strings = st.from_regex(
    r"[0-3]?[0-9]/[01]?[0-9]/(20)?1[0-2] [0-2]?[0-9]:[0-6][0-9]"
)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def day_first(value):
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", value or "", re.ASCII
    )
    try:
        day, month, year, hour, minute = map(int, match.groups())
        return datetime(year, month, day, hour, minute)
    except (AttributeError, ValueError):
        return None


def parse_day_first(column):
    return dates.parse_local_time(column, "d/M/yyyy H:mm")


def test_parses_only_valid_dates_matching_full_pattern(spark):
    values = ["1/2/2011 3:04", "01/02/2011 03:04", "29/2/2012 0:00", "31/12/9999 23:59"]
    values += ["13/3/2011 2:30", "10/10/1582 0:00", "1/1/0001 0:00", "1/1/0000 0:00"]
    values += ["29/2/1900 0:00", "1/2/2011 24:00", "1/2/2011 3:4"]
    values += ["1/2/2011 3:04\n", "0/1/2011 1:00"]
    values += [
        "1/2/+2011 3:04",
        "١/2/2011 3:04",
        "2011-02-01 03:04",
        "2011",
        "now",
        "",
        None,
    ]
    assert apply_column_function(spark, parse_day_first, values) == list(
        map(day_first, values)
    )


@fast_settings
@given(st.lists(date_like_strings, min_size=30))
def test_date_parsing_matches_python(spark, values):
    assert apply_column_function(spark, parse_day_first, values) == list(
        map(day_first, values)
    )


@pytest.mark.parametrize(
    "pattern, value, expected",
    [
        ("M/d/yyyy H:mm", "12/31/2010 8:26", datetime(2010, 12, 31, 8, 26)),
        ("dd.MM.yyyy", "31.12.2010", datetime(2010, 12, 31)),
        (
            "yyyy-MM-dd HH:mm:ss",
            "2010-12-31 08:26:07",
            datetime(2010, 12, 31, 8, 26, 7),
        ),
        ("d MMM yyyy h:mm a", "31 Dec 2010 8:26 PM", datetime(2010, 12, 31, 20, 26)),
    ],
)
def test_parses_other_date_patterns(spark, pattern, value, expected):
    actual = apply_column_function(
        spark, lambda x: dates.parse_local_time(x, pattern), [value, "31/12/2010 8:26"]
    )
    assert actual == [expected, None]


def test_iso_timestamps_are_truncated_to_microseconds(spark):
    expected = {
        "2011-03-13T02:30": datetime(2011, 3, 13, 2, 30),
        "2011-12-10T01:02:03.9999999": datetime(2011, 12, 10, 1, 2, 3, 999999),
        "2011-12-10 01:02": None,
        "2011-12-10T01:02Z": None,
        "2011-12-10T01:02:03.": None,
        "2011-12-10T01:02:60": None,
        "2011-12-10T1:02": None,
        "2011-12-10": None,
    }
    assert apply_column_function(spark, dates.parse_iso_local_time, expected) == list(
        expected.values()
    )


def test_negative_delays_round_down(spark):
    start = dates.local_time(datetime(2011, 1, 1, 0, 0, 0, 1500))
    end_times = [
        datetime(2011, 1, 1, 0, 0, 0, micros)
        for micros in (0, 500, 1499, 1500, 2499, 2500)
    ]
    actual = apply_column_function(
        spark, lambda end: dates.millis_between(start, end), end_times, "timestamp_ntz"
    )
    assert actual == [-2, -1, -1, 0, 0, 1]


@fast_settings
@given(st.lists(st.decimals(-10_000, 10_000, places=4), min_size=1))
def test_monetary_sums_are_exact(spark, amounts):
    def sum_amounts(column):
        return money.from_ticks(F.sum(money.to_ticks(column)))

    assert apply_column_function(spark, sum_amounts, map(float, amounts), "double") == [
        float(sum(amounts))
    ]


def test_amounts_outside_exact_range_round_trip(spark):
    amounts = [1e-12, 0.123456789, 1e200]
    actual = apply_column_function(
        spark, lambda x: money.from_ticks(money.to_ticks(x)), amounts, "double"
    )
    assert actual == pytest.approx(amounts, rel=1e-15, abs=0)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.0, 1.01], 1.01),
        ([-1.0, -1.01], -1.01),
        ([0.1, 0.2, 0.015], 0.11),
        ([0.00499999], 0.0),
        ([1e30, 3e30], 2e30),
        ([1e15, *[1.0] * 6999], 142857142858.14),
        ([3e15, -3e15, 0.1], 0.03),
        ([math.inf, 1.0], math.inf),
        ([], None),
    ],
)
def test_mean_rounds_half_away_from_zero(spark, values, expected):
    [mean] = apply_column_function(spark, money.mean_in_cents, values, "double")
    assert mean == (None if expected is None else pytest.approx(expected, rel=1e-15))


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    values = ["7", "+007", "-2147483648", "2147483648", "7.0", " 7", "7L", "7\n", ""]
    actual = apply_column_function(
        spark, lambda x: text.parse_integer(x, "int"), values
    )
    assert actual == [7, 7, -(2**31), *[None] * 6]


def test_parse_double_accepts_only_decimals_infinity_and_nan(spark):
    valid = {
        " 2.5 ": 2.5,
        "1e2": 100.0,
        ".5": 0.5,
        "-Inf": -math.inf,
        "+Infinity": math.inf,
    }
    invalid = ["1.5f", "1d", "0x1p3", "nan", "inf", "3,40", "£2", "."]
    *actual, nan = apply_column_function(
        spark, text.parse_double, [*valid, *invalid, "NaN"]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]
    assert math.isnan(nan)


def test_segment_names(spark):
    assert apply_column_function(
        spark, labels.segment_name, [0, 1, 2, 3, -1, 9, None], "bigint"
    ) == [
        "Churn Risk",
        "Loyal / Frequent",
        "New / Promising",
        "High Value VIP",
        "Unclassified",
        "Unknown",
        "Unknown",
    ]
