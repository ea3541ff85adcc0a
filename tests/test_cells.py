"""Tests for the column functions that handle numbers, versions, timestamps and JSON."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from statmill.functions.cells import cast_double, cast_integral, is_calendar_year
from statmill.functions.clock import floor_to_minutes
from statmill.functions.responses import (
    parse_data_records,
    is_complete_json,
    one_line_json,
)
from statmill.functions.versions import version_number
from tests.support import apply, at_minute, session_settings

json_documents = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=2), inner),
    max_leaves=6,
)


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_do_not_depend_on_ansi_mode(spark, ansi):
    values = ["+2.0", "2.0e0", "-110.7", "", "-", "(NA)", "1,5", "2.0*", None]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, cast_double, values) == [2.0, 2.0, -110.7, *[None] * 6]
        assert apply(spark, cast_integral, values) == [2, 2, -110, *[None] * 6]


def test_cast_integral_returns_exact_value_or_null(spark):
    values = ["9007199254740993", "1e30", "NaN"]
    assert apply(spark, cast_integral, values) == [9007199254740993, None, None]
    assert apply(spark, lambda col: cast_integral(col, "int"), ["3000000000"]) == [None]


@pytest.mark.parametrize("cast", [cast_double, cast_integral])
def test_strict_casts_reject_unparseable_values_but_allow_missing_values(spark, cast):
    def cast_strict(col):
        return cast(col, strict=True)

    assert apply(spark, cast_strict, ["1", "", None]) == [1.0, None, None]
    with pytest.raises(Exception, match=r"Unreadable value: '\(NA\)'"):
        apply(spark, cast_strict, ["1", "(NA)"])


def test_calendar_year_requires_four_ascii_digits(spark):
    values = ["2013", "0001", "13", "2013.0", "2013\n", "+201", "٢٠١٣"]
    assert apply(spark, is_calendar_year, values) == [True, True, *[False] * 5]


def test_version_number_parses_only_digit_strings(spark):
    versions = ["10", "007", "v1", "-1", "1.0", ""]
    assert apply(spark, version_number, versions) == [10, 7, *[None] * 4]


def test_floor_to_minutes_ignores_session_time_zone(spark):
    dst_gap_ts = at_minute(69 * 24 * 60 + 150)
    timestamps = [at_minute(29.999), at_minute(30), dst_gap_ts]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        floored = apply(
            spark, lambda ts: floor_to_minutes(ts, 30), timestamps, "timestamp_ntz"
        )
    assert floored == [at_minute(0), at_minute(30), dst_gap_ts]


def test_is_complete_json_accepts_only_valid_documents(spark):
    valid = ["{}", " null\n", "7", '"text"', '{"a": 1, "a": 2}', "[1e999]"]
    invalid = [None, "", "{} x", "{}{}", "1, 2", "[1,]", "{'a': 1}", "NaN", "<html>"]
    invalid += ["1]", '1, "x"]']
    assert apply(spark, is_complete_json, valid + invalid) == [True] * 6 + [
        False
    ] * len(invalid)


@given(st.lists(json_documents, min_size=10, max_size=20))
def test_truncated_json_validation_matches_stdlib_parser(spark, values):
    prefixes = [
        text[:end] for text in map(json.dumps, values) for end in range(len(text) + 1)
    ]
    assert apply(spark, is_complete_json, prefixes) == list(map(is_json, prefixes))


@given(st.lists(json_documents, min_size=10, max_size=20))
def test_one_line_json_preserves_value(spark, values):
    lines = apply(
        spark, one_line_json, [json.dumps(value, indent=2) for value in values]
    )
    assert [json.loads(line) for line in lines] == values
    assert not any("\n" in line for line in lines)


@pytest.mark.parametrize(
    "stray", ["null", "5", '""', '"text"', "true", "[]", '[{"Year": 9}]']
)
def test_non_object_element_does_not_affect_other_records(spark, stray):
    body = f'{{"data": [{{"Year": 1}}, {stray}, {{"Year": "2"}}]}}'
    years = apply(
        spark, lambda col: parse_data_records(col, "Year string")["Year"], [body]
    )
    assert years == [["1", None, "2"]]
