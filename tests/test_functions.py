"""Tests for column expressions, using Python's arithmetic and parsers as the reference."""

import csv
import io
import math
import re
from datetime import datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, when

from tickloom.functions import clock, numbers, text
from tickloom.operators.feed import encode_quotes
from tickloom.operators.ticks import minute_bucket
from tickloom.runtime import create_local_dataframe

large_example_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
finite_doubles = st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False)


def evaluate(spark, data_type: str, values, expression) -> list:
    df = create_local_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression(col("x"))).toArrow()[0].to_pylist()


@large_example_settings
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=50))
def test_timestamp_arithmetic_ignores_session_timezone(spark, times):
    times = [
        *times,
        datetime(2025, 3, 9, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    epoch = datetime(1970, 1, 1)

    def eval_expr(expression):
        return evaluate(spark, "timestamp_ntz", times, expression)

    assert eval_expr(clock.minute_of) == [
        t.replace(second=0, microsecond=0) for t in times
    ]
    assert eval_expr(clock.epoch_minutes) == [
        (t - epoch) // timedelta(minutes=1) for t in times
    ]
    assert eval_expr(clock.session_stamp) == [f"{t:%Y%m%d_%H%M%S}" for t in times]
    assert eval_expr(lambda t: clock.from_epoch_micros(clock.epoch_micros(t))) == times
    expected_buckets = [t - (t - epoch) % timedelta(minutes=15) for t in times]
    assert eval_expr(lambda t: clock.time_bucket(t, 15)) == expected_buckets


def test_parse_log_time_truncates_to_micros_and_returns_null_if_invalid(spark):
    cases = {
        "2025-03-09T02:59:59.9999999Z": datetime(2025, 3, 9, 2, 59, 59, 999_999),
        "2025-02-29T02:59:59.0000000Z": None,
        "2025-03-09T24:00:00.0000000Z": None,
        "2025-03-09T02:59:59.999999Z": None,
        "2025-03-09 02:59:59.9999999Z": None,
        "2025-03-09T02:59:59.9999999Z\n": None,
    }
    assert evaluate(spark, "string", cases, clock.parse_log_time) == list(
        cases.values()
    )


@large_example_settings
@given(st.lists(finite_doubles, min_size=100))
def test_plain_decimal_round_trips_without_exponent(spark, values):
    formatted = evaluate(spark, "double", values, numbers.plain_decimal)
    assert not any(
        "e" in number.lower() or number.endswith(".0") for number in formatted
    )
    assert evaluate(spark, "string", formatted, numbers.parse_decimal) == values


def test_plain_decimal_uses_shortest_representation(spark):
    values = [0.0, -0.0, 413.0, 0.125, 1e-7, -2.5e-5, 1e7, 12345678.5, 2e23, 0.1 + 0.2]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    formatted = evaluate(
        spark, "double", [*values, math.nan, -math.inf, None], numbers.plain_decimal
    )
    assert formatted == [*expected, "NaN", "-Infinity", None]


@large_example_settings
@given(st.lists(finite_doubles, min_size=100), st.integers(0, 99))
def test_plain_decimal_uses_minimal_digits_for_finite_doubles(spark, values, seed):
    random_doubles = (
        np.random.default_rng(seed).integers(1, 0x7FF << 52, 500).view(float).tolist()
    )
    powers_of_two = [2.0**exponent for exponent in range(seed % 5 - 1074, 1024, 5)]
    values = [
        *values,
        *random_doubles,
        *powers_of_two,
        7.030704579894249e18,
        5e-324,
        1e23,
    ]
    formatted = evaluate(spark, "double", values, numbers.plain_decimal)
    assert list(map(float, formatted)) == values

    def count_digits(number: str) -> int:
        return len(number.replace(".", "").strip("-0"))

    assert list(map(count_digits, formatted)) == [
        count_digits(np.format_float_positional(v)) for v in values
    ]


@large_example_settings
@given(st.lists(st.lists(st.text('a, "\\é#'), min_size=3, max_size=3), min_size=50))
def test_csv_records_round_trip(spark, records):
    records = [*records, ['",' * 20_000, "", '"']]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines(keepends=True)

    def parse_line(line):
        record = text.strip_line_end(line)
        fields = transform(text.split_csv_fields(record), text.csv_value)
        return when(text.has_csv_fields(record, 3), fields)

    assert evaluate(spark, "string", lines, parse_line) == [
        [f or None for f in r] for r in records
    ]


def test_sanitize_file_name(spark):
    cases = {"/NQ:XCME": "_NQ_XCME", 'a\\b"<>|*?\x1f': "a_b_______", " Ø, x": " Ø, x"}
    cases |= dict.fromkeys([None, "", " \t\N{NO-BREAK SPACE}"], "blank")
    names = evaluate(
        spark, "string", cases, lambda name: text.sanitize_file_name(name, "blank")
    )
    assert names == list(cases.values())


def test_encode_quotes_serializes_map_like_struct(spark):
    properties = [("Bid", 2.0), ("Ask", None)]
    feed_df = create_local_dataframe(
        spark, "quote map<string,double>", [(properties,), (None,)]
    )
    dumps = [row.quote_dump for row in encode_quotes(feed_df, "Top").collect()]
    assert dumps == ["Top {Bid=2, Ask=null }", "null"]


@large_example_settings
@given(st.lists(st.text('a,"é', max_size=9), min_size=300))
def test_csv_fast_paths_match_full_regex(spark, records):
    field_pattern = r'("(?:[^"]|"")*"|[^,"]*)'
    records = [*records, "", ",,", 'a,b,"c,""d"', '"a,b",c,d', 'a,b,"c', "a,b,c,d"]
    matches = [
        re.fullmatch(",".join([field_pattern] * 3), record) for record in records
    ]

    def parse_record(record):
        return when(text.has_csv_fields(record, 3), text.split_csv_fields(record, 3))

    assert evaluate(spark, "string", records, parse_record) == [
        m and list(m.groups()) for m in matches
    ]


def test_minute_bucket_ignores_session_timezone_and_keeps_null_timestamps(spark):
    times = [
        datetime(2025, 3, 9, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    df = create_local_dataframe(
        spark, "utc_now timestamp_ntz", [(time,) for time in times]
    )
    minutes = minute_bucket(df).toArrow()["minute"].to_pylist()
    assert minutes == [time and time.replace(second=0, microsecond=0) for time in times]
