"""Tests for column expressions against hand-computed values."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintlake.functions import numbers, racing, text, times
from tests.building import make_dataframe, values


def apply_column_function(function, inputs, input_type="string"):
    df = make_dataframe(f"place int, input {input_type}", enumerate(inputs))
    return values(
        df.withColumn("output", function(F.col("input"))), "output", by="place"
    )


def check(function, cases, input_type="string"):
    assert dict(zip(cases, apply_column_function(function, cases, input_type))) == cases


def test_time_text_to_ms_parses_both_formats_and_rounds_half_up():
    valid_cases = {
        "1:37.284": 97_284,
        "97.5": 97_500,
        "1:37.5": 97_500,
        " +2\t": 2000,
        "12:75": 795_000,
    }
    rounding_cases = {"0.0005": 1, "-0.0005": -1, "2.6745": 2675, "1:00.00049": 60_000}
    invalid_cases = dict.fromkeys(
        [None, "", "1:02:03.5", "1e3", "97,5", "nan", "-1:30", "1:+30", "9" * 17]
    )
    check(
        times.time_text_to_ms,
        valid_cases
        | rounding_cases
        | invalid_cases
        | {"9223372036854775.807": 2**63 - 1},
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.decimals(0, 99, places=5)),
        min_size=30,
        max_size=60,
    )
)
def test_time_text_to_ms_matches_decimal_arithmetic(durations):
    texts = [f"{minutes}:{abs(seconds):f}" for minutes, seconds in durations]
    exact_ms = [(minutes * 60 + seconds) * 1000 for minutes, seconds in durations]
    assert apply_column_function(times.time_text_to_ms, texts) == [
        int(ms.quantize(Decimal(1), ROUND_HALF_UP)) for ms in exact_ms
    ]


def test_parses_timedelta_strings_to_seconds():
    texts = [
        "0 days 00:01:39.019000",
        "-1 days +23:58:20",
        "0 days 00:00:00",
        "2 days 01:00:00",
        "NaT",
        "12.5",
        None,
    ]
    assert apply_column_function(times.day_form_to_seconds, texts) == [
        pytest.approx(99.019),
        -100,
        0,
        176_400,
        None,
        None,
        None,
    ]
    check(
        times.duration_to_seconds, {"12.5": 12.5, "0 days 00:00:01": 1.0, "1e3": None}
    )


def test_seconds_to_ms_converts_valid_values_and_returns_null_for_non_finite_or_overflow():
    assert apply_column_function(
        times.seconds_to_ms, [90.0004, 1.005, nan, inf, 1e17], "double"
    ) == [90_000, 1005, None, None, None]


def test_read_iso_date_rejects_invalid_dates_and_trailing_whitespace():
    valid_cases = dict.fromkeys(
        ["2024-02-29", "2024-02-29T23:59", "2024-02-29 00:00:59"], date(2024, 2, 29)
    )
    check(
        times.read_iso_date,
        valid_cases
        | dict.fromkeys(["2023-02-29", "2024-02-29T24:00", "2024-02-29\n", "2024-2-9"]),
    )


def test_number_and_flag_parsers_accept_only_their_own_formats():
    check(text.read_digits, {"007": 7, "-1": None, "3.0": None, "": None, "1\n": None})
    check(text.read_whole_number, {"3.0": 3, "-4": -4, "3.5": None, " 3": None})
    check(text.read_number, {"-3.5": -3.5, "1e2": None, "NaN": None, "Infinity": None})
    check(text.read_flag, {"TRUE": True, "1.0": True, "False": False, "true ": None})


def test_strip_removes_only_leading_and_trailing_unicode_whitespace():
    check(text.strip, {"\t a b 　\n": "a b", " ": "", "​x": "​x"})


def test_extract_dict_repr_value_finds_key_at_any_position():
    cases = {
        "{'number': None, 'name': \"O'Hara\", 'driverId': 'o hara'}": "o hara",
        "{'driverId': ''}": "",
        "{'driverId': 'cut of": None,
        "{'driverId': None}": None,
    }
    check(lambda value: text.extract_dict_repr_value(value, "driverId"), cases)


def test_clamp_preserves_nulls_and_finite_replaces_nan_and_infinity_with_null():
    assert apply_column_function(
        lambda value: numbers.clamp(value, -5, 5), [-9.0, 1.0, 9.0, None], "double"
    ) == [-5, 1, 5, None]
    assert apply_column_function(numbers.finite, [1.0, nan, -inf], "double") == [
        1.0,
        None,
        None,
    ]


def test_scaled_ratio_rounds_half_up_exactly():
    check(
        lambda count: numbers.scaled_ratio(10_000, count, F.lit(20_000)),
        {201: 101, 535: 268, 0: 0},
        "bigint",
    )


def test_split_race_id_requires_exactly_two_integers():
    def split_to_array(race_id):
        return F.array(*racing.split_race_id(race_id).values())

    check(
        split_to_array,
        {
            "2024_07": [2024, 7],
            "2024_7_1": [None, None],
            "x_7": [None, None],
            "1_" + "9" * 20: [None, None],
        },
    )


def test_eras_change_in_2010_and_2014():
    first_era, second_era, third_era = racing.ERAS
    check(
        racing.era,
        {
            2009: first_era,
            2010: second_era,
            2013: second_era,
            2014: third_era,
            None: None,
        },
        "bigint",
    )
