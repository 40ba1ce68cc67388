"""Tests for column expressions against Python's parsers. The malformed strings are synthetic."""

import csv
import datetime
import itertools
import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.functions.columns import column, row_hash
from chartloom.functions.fields import parse_field_text, split_fields, parse_typed_value
from chartloom.functions.numbers import (
    classify_limit_breach,
    is_non_numeric,
    percent,
    to_number,
)
from chartloom.functions.sizes import dictionary_index_bytes, text_bytes
from chartloom.functions.times import (
    age_in_years,
    to_date,
    parse_timestamp,
    to_utc_date,
    utc_midnight,
)
from chartloom.schemas import INT, LONG, MONEY
from chartloom.session import overridden
from tests.odd_records import NUMERIC_STRINGS, NON_NUMERIC_STRINGS, csv_line
from tests.support import assert_rows, at, day, make_df


def assert_maps(spark, input_type, expression, cases):
    input_df = make_df(spark, f"x {input_type}", [(value,) for value in cases])
    assert_rows(input_df.select("x", expression), cases.items())


def reference_parse_number(text):
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    )
    return float(text) if match and math.isfinite(float(text)) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_finite_decimal_strings(spark, ansi):
    short_strings = ("".join(chars) for chars in itertools.product("1.e- d", repeat=4))
    inputs = {
        *NUMERIC_STRINGS,
        *filter(None, NON_NUMERIC_STRINGS),
        *short_strings,
        "9" * 400,
        "0." + "3" * 20_000,
    }
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            "string",
            to_number("x"),
            {text: reference_parse_number(text) for text in inputs},
        )


def test_is_non_numeric_is_false_for_null(spark):
    assert_maps(
        spark,
        "string",
        is_non_numeric("x"),
        {None: False, "": True, "None": True, "1": False},
    )


def test_percent_rounds_half_to_even_and_is_null_for_zero_denominator(spark):
    df = make_df(
        spark, "part long, whole long", [(1, 800), (3, 800), (201, 20_000), (0, 0)]
    )
    assert_rows(
        df.select(percent("part", "whole", 2)), [(0.12,), (0.38,), (1.0,), (None,)]
    )


def test_limits_are_inclusive_and_nan_means_unbounded(spark):
    cases = [
        (1.0, 1.0, 2.0, None),
        (2.0, 1.0, 2.0, None),
        (0.5, 1.0, None, "low"),
        (9.0, None, 2.0, "high"),
        (0.5, math.nan, math.nan, None),
        (5.0, 9.0, 1.0, "low"),
    ]
    df = make_df(spark, "v double, low double, high double", cases)
    assert_rows(df.select("*", classify_limit_breach("v", "low", "high")), cases)


@pytest.mark.usefixtures("far_from_utc")
def test_parse_timestamp_applies_offsets_and_defaults_to_utc(spark):
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
    ]
    malformed = [
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00+0530",
        "2024-01-01T00:00:00Z\n",
    ]
    cases = {
        "2024-02-29T23:30:00Z": at("2024-02-29T23:30"),
        "2024-02-29T23:30:00": at("2024-02-29T23:30"),
        "2024-03-01T05:00:00+05:30": at("2024-02-29T23:30"),
        "1969-12-31T16:00:00-08:00": at("1970-01-01"),
        **dict.fromkeys([*out_of_range, *malformed, "2024-01-01T00:00:00+05:75", None]),
    }
    assert_maps(spark, "string", parse_timestamp("x"), cases)


def test_to_date_returns_null_for_invalid_dates(spark):
    cases = dict.fromkeys(
        ["1900-02-29", "2024-1-1", "2024", "0000-01-01", " 2024-01-01"]
    )
    assert_maps(
        spark, "string", to_date("x"), {"2000-02-29": day("2000-02-29"), **cases}
    )


@pytest.mark.usefixtures("far_from_utc")
def test_date_conversions_use_utc_before_and_after_epoch(spark):
    timestamps = map(
        at, ["1969-12-31T23:59:59.999999", "1970-01-01", "2024-06-30T23:59:59.999999"]
    )
    assert_maps(
        spark, "timestamp", to_utc_date("x"), {ts: ts.date() for ts in timestamps}
    )
    dates = ["1928-01-07", "2100-01-01"]
    assert_maps(
        spark, "date", utc_midnight("x"), {day(text): at(text) for text in dates}
    )


def test_age_in_years_is_correct_around_leap_day(spark):
    birth_dates = [day("2000-02-27") + datetime.timedelta(days) for days in range(5)]
    as_of_dates = [
        date + datetime.timedelta(days)
        for date in birth_dates
        for days in (0, 365, 1461)
    ]
    expected = [
        (
            (
                dob,
                as_of,
                as_of.year
                - dob.year
                - ((as_of.month, as_of.day) < (dob.month, dob.day)),
            )
            if as_of >= dob
            else (dob, as_of, None)
        )
        for dob, as_of in itertools.product(birth_dates, as_of_dates)
    ]
    df = make_df(spark, "born date, on date", expected)
    assert_rows(df.select("*", age_in_years("born", "on")), expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(st.lists(st.text('a,"\\ é', max_size=4), min_size=2), min_size=40),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_fields(spark, records, quoting):
    cases = {
        csv_line(fields, quoting): [field or None for field in fields]
        for fields in records
    }
    assert_maps(
        spark,
        "string",
        F.transform(split_fields("x"), lambda f: parse_field_text(f)),
        cases,
    )


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    long_value = 'said "no", ' * 20_000
    cases = {csv_line(["a", long_value, "b"]): long_value}
    assert_maps(spark, "string", parse_field_text(split_fields("x")[1]), cases)


def test_parse_typed_value_rejects_lossy_casts(spark):
    int_cases = {
        "444814009": 444814009,
        "+7": 7,
        "7.0": 7,
        "7.5": None,
        "1e3": None,
        "1,000": None,
    }
    assert_maps(
        spark, "string", parse_typed_value("x", LONG), {**int_cases, str(2**63): None}
    )
    assert_maps(
        spark, "string", parse_typed_value("x", INT), {**int_cases, str(2**31): None}
    )
    valid_amounts = {
        text: Decimal(text) for text in ["999999999999.99", "-.5", "3.", "1.2500"]
    }
    invalid_amounts = dict.fromkeys(["1000000000000", "1.255", "$1", "n/a", "-", "."])
    assert_maps(
        spark,
        "string",
        parse_typed_value("x", MONEY),
        {**valid_amounts, **invalid_amounts},
    )


def test_size_estimates_use_utf8_bytes_and_narrowest_index_type(spark):
    assert_maps(spark, "string", text_bytes("x"), {None: 4, "": 4, "é": 6})
    assert_maps(
        spark,
        "long",
        dictionary_index_bytes("x"),
        {126: 1, 127: 2, 32_766: 2, 32_767: 4},
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2


def test_column_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c").select(column("a.b`c")).first() == (0,)
