"""Tests for quarterly operators: parity with pure-Python references, and shuffle volume."""

import math
import re
from itertools import product
from random import Random
from statistics import fmean

import pytest

from statmill.functions.cells import QUARTERS
from statmill.operators.quarterly import seasonally_adjust, compute_year_over_year
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    shuffle_row_counts,
)

CLEAN_SCHEMA = "series_id string, year string, period string, value double"
NAMES = [f"S{n}" for n in range(20)]
YEARS = range(1980, 2020)
INVALID_OBSERVATIONS = [
    (None, "2003", "Q01", 1.0),
    *(
        ("whole", year, "Q01", 999.0)
        for year in (None, "", "03", "FY2003", "2003.0", "-003")
    ),
    *(("whole", "2003", period, 999.0) for period in (None, "", "Q05", "Q1", "q01")),
    *(("whole", "2003", "Q04", value) for value in (None, math.nan, math.inf)),
    *(("blank", "2003", "Q04", value) for value in (None, math.nan, -math.inf)),
]


@pytest.fixture(scope="module")
def calendars():
    """Return each series' values keyed by quarter index, with gaps of varied size and position."""
    rng = Random(0)
    quarter_indices = {
        "whole": range(4 * 1999, 4 * 2012),
        "single": [4 * 2003 + 3],
        "short": range(4 * 2003, 4 * 2003 + 7),
        "far apart": [*range(9), *range(4 * 9998, 4 * 10000)],
        **{
            f"without {n}": [t for t in range(8000, 8048) if t // 4 != 2002 + n]
            for n in range(4)
        },
        **{
            f"gaps {n}": [t for t in range(8000, 8080) if rng.random() < 0.85]
            for n in range(6)
        },
    }
    return {
        series_id: {t: rng.randint(-9, 9) / 10 for t in indices}
        for series_id, indices in quarter_indices.items()
    }


@pytest.fixture
def odd_archive(spark, calendars):
    """Return `calendars` in random order, with exact and lower-valued duplicates and invalid rows."""
    rows = [
        (
            series_id,
            f"{quarter_idx // 4:04d}",
            QUARTERS[quarter_idx % 4],
            value - decrement,
        )
        for series_id, values in calendars.items()
        for quarter_idx, value in values.items()
        for decrement in (0, 0, 1)
    ] + INVALID_OBSERVATIONS
    Random(1).shuffle(rows)
    return make_df(spark, rows, CLEAN_SCHEMA)


@pytest.fixture
def crowded_archive(spark):
    """Return complete series plus one skewed observation key with many distinct values."""
    rows = [(*key, 1.0) for key in product(NAMES, map(str, YEARS), QUARTERS)]
    return make_df(
        spark,
        rows + [("S0", "2000", "Q01", float(n)) for n in range(1000)],
        CLEAN_SCHEMA,
    )


def test_year_over_year_matches_python_reference(calendars, odd_archive):
    expected = []
    for series_id, values in calendars.items():
        for quarter_idx, value in values.items():
            previous = values.get(quarter_idx - 4)
            pct_change = 100 * (value - previous) / abs(previous) if previous else None
            trailing_values = [values.get(quarter_idx - lag) for lag in range(4)]
            total = None if None in trailing_values else round(sum(trailing_values), 6)
            expected.append(
                (
                    series_id,
                    quarter_idx // 4,
                    quarter_idx % 4 + 1,
                    value,
                    previous,
                    pct_change,
                    total,
                )
            )
    assert_same_rows(compute_year_over_year(odd_archive), expected)


def test_year_over_year_uses_one_small_shuffle_and_no_sort(crowded_archive):
    yoy_df = compute_year_over_year(crowded_archive)
    shuffle_counts = shuffle_row_counts(yoy_df)
    assert len(shuffle_counts) == 1
    assert shuffle_counts[0] < len(NAMES) * len(YEARS) / 2
    assert "Sort" not in get_executed_plan(yoy_df)


@pytest.mark.parametrize("rows", [[], INVALID_OBSERVATIONS])
def test_year_over_year_is_empty_without_valid_observations(spark, rows):
    assert_same_rows(compute_year_over_year(make_df(spark, rows, CLEAN_SCHEMA)), [])


def test_seasonal_adjustment_matches_python_reference(calendars, odd_archive):
    expected = []
    for series_id, values in calendars.items():
        trends = {}
        for quarter_idx in values:
            window = [values.get(quarter_idx + offset) for offset in range(-2, 3)]
            if None not in window:
                trends[quarter_idx] = (sum(window) + sum(window[1:4])) / 8
        detrended = [
            [values[t] - trends[t] for t in trends if t % 4 == n] for n in range(4)
        ]
        effects = [fmean(deviations) for deviations in detrended if deviations]
        for quarter_idx, value in values.items():
            seasonal = (
                effects[quarter_idx % 4] - fmean(effects) if len(effects) == 4 else None
            )
            components = (
                trends.get(quarter_idx),
                seasonal,
                None if seasonal is None else value - seasonal,
            )
            expected.append(
                (series_id, quarter_idx // 4, quarter_idx % 4 + 1, value, *components)
            )
    assert_same_rows(seasonally_adjust(odd_archive), expected)


def test_seasonal_adjustment_packs_multiple_years_per_shuffled_row(crowded_archive):
    assert sum(shuffle_row_counts(seasonally_adjust(crowded_archive))) < len(
        NAMES
    ) * len(YEARS)


def test_seasonal_adjustment_sorts_years_before_exploding_quarters(crowded_archive):
    plan = get_executed_plan(seasonally_adjust(crowded_archive))
    assert re.findall("posexplode|Sort", plan) == ["posexplode", "Sort"]


@pytest.mark.parametrize("rows", [[], INVALID_OBSERVATIONS])
def test_seasonal_adjustment_is_empty_without_valid_observations(spark, rows):
    assert_same_rows(seasonally_adjust(make_df(spark, rows, CLEAN_SCHEMA)), [])
