from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from meterwatch.functions.numbers import dollars, parse_number, rounded_percent
from meterwatch.functions.times import calendar_columns, parse_logged_time
from meterwatch.runtime import create_local_df
from tests import brute_force


def apply(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_logged_time_is_day_first_and_returns_null_if_invalid(spark):
    expected = {
        "03-02-2024 05:00": datetime(2024, 2, 3, 5),
        " 3/2/2024 5:00:30 ": datetime(2024, 2, 3, 5, 0, 30),
        "2024-02-03": datetime(2024, 2, 3),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "29-02-2024": datetime(2024, 2, 29),
    }
    # Synthetic timestamps, intentionally malformed.
    invalid_timestamps = [
        "04/27/2024",
        "29-02-2023",
        "03-02/2024",
        "03-02-2024T05:00",
        "2024-2-3",
        "2024-02-03 24:00",
        "2024-02-03 23:59:60",
        "2024-02-03 05:00:00.5",
        "2024-02-03\n",
        "\t2024-02-03",
        "0000-01-01",
        "٣-02-2024",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    assert dict(zip(expected, apply(spark, parse_logged_time, expected))) == expected


FUZZ_DATE_PATTERN = (
    r" ?([0-3]?[0-9][-/][01]?[0-9][-/]202[34]|202[34]-[01][0-9]-[0-3][0-9])"
)
FUZZ_TIME_PATTERN = r"([ T][0-2]?[0-9]:[0-6][0-9](:[0-6][0-9])?)? ?"


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(FUZZ_DATE_PATTERN + FUZZ_TIME_PATTERN, fullmatch=True),
        min_size=40,
    )
)
def test_parse_logged_time_matches_reference_parser(spark, texts):
    assert apply(spark, parse_logged_time, texts) == [
        brute_force.parse_timestamp(t) for t in texts
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0, "1e-999": 0.0}
    invalid_numbers = [
        "1e999",
        "Infinity",
        "NaN",
        "1f",
        "0x1p3",
        "12 kWh",
        "\t1",
        ".",
        None,
    ]
    expected |= dict.fromkeys(invalid_numbers)
    assert dict(zip(expected, apply(spark, parse_number, expected))) == expected


@pytest.mark.parametrize(
    "part, whole, expected",
    [(1, 800, 0.12), (3, 800, 0.38), (203, 20_000, 1.02), (2, 3, 66.67), (0, 0, None)],
)
def test_rounded_percent_rounds_half_to_even(spark, part, whole, expected):
    assert (
        spark.range(1).select(rounded_percent(str(part), str(whole))).first()[0]
        == expected
    )


def test_dollars(spark):
    assert apply(spark, dollars, [0.0, 1234567.6], "double") == ["$0", "$1,234,568"]


def test_business_hours_include_full_last_hour_and_weekends(spark):
    saturday_times = [
        datetime(2024, 2, 3, *hour_minute)
        for hour_minute in [(7, 59), (8, 0), (18, 59), (19, 0)]
    ]
    df = create_local_df(
        spark, [(ts,) for ts in [*saturday_times, None]], "ts timestamp_ntz"
    )
    assert df.withColumns(calendar_columns()).drop("ts").collect() == [
        (7, 5, 2, 1, 0),
        (8, 5, 2, 1, 1),
        (18, 5, 2, 1, 1),
        (19, 5, 2, 1, 0),
        (0, 0, 0, 0, 0),
    ]
