"""Tests for best-year changes caused by revisions: edge cases and shuffle volume."""

import math
from itertools import product

from statmill.functions.cells import PERIODS
from statmill.operators.revisions import best_year_changes
from tests.support import assert_same_rows, at_minute, make_df, shuffle_row_counts

CLEAN_SCHEMA = "series_id string, year string, period string, value double"
REVISION_SCHEMA = f"{CLEAN_SCHEMA}, released_at timestamp_ntz, revision_id bigint"


def compute_changes(spark, rows, revisions):
    return best_year_changes(
        make_df(spark, rows, CLEAN_SCHEMA), make_df(spark, revisions, REVISION_SCHEMA)
    )


def test_shuffles_one_row_per_series_year_despite_duplicates(spark):
    series_ids = [f"S{n}" for n in range(20)]
    years = [str(year) for year in range(2000, 2020)]
    rows = [(*key, 1.0) for key in product(series_ids, years, PERIODS)]
    rows += [("S0", "2000", "Q01", -float(n)) for n in range(1000)]
    revisions = [
        (series_id, "2005", "Q02", 2.0, at_minute(0), n)
        for n, series_id in enumerate(series_ids)
    ]
    assert max(shuffle_row_counts(compute_changes(spark, rows, revisions))) < 1.2 * len(
        series_ids
    ) * len(years)
    expected = [(series_id, "2000", 5.0, "2005", 6.0) for series_id in series_ids]
    assert_same_rows(compute_changes(spark, rows, revisions), expected)


def test_nonstandard_periods_are_deduplicated_and_revised_independently(spark):
    period_values = [
        ("Q01", 1.0),
        ("Q1", 2.0),
        ("Q1", 0.5),
        ("q01", 4.0),
        ("M13", 8.0),
        ("", 16.0),
    ]
    rows = [("A", "FY13", *pair) for pair in period_values * 2] + [
        ("A", "2014", "Q05", 30.0)
    ]
    rows += [("B", "2013", "Q01", 5.0), ("B", "2014", "Q01", 4.0)]
    revisions = [
        ("A", "FY13", "M13", 6.0, at_minute(0), 1),
        ("B", "2014", "Q1", 3.0, at_minute(0), 2),
    ] * 2
    expected = [("A", "FY13", 31.0, "2014", 30.0), ("B", "2013", 5.0, "2014", 7.0)]
    assert_same_rows(compute_changes(spark, rows, revisions), expected)


def test_withdrawn_value_yields_no_total_instead_of_zero(spark):
    withdrawals = {"null": None, "nan": math.nan, "infinite": math.inf}
    rows, revisions = [], []
    for n, (series_id, value) in enumerate(withdrawals.items()):
        rows += [(series_id, "2012", "Q01", value), (series_id, "2014", "Q03", -1.0)]
        rows += [(series_id, "2013", "Q02", value), (series_id, "2013", "Q02", 5.0)]
        revisions += [(series_id, "2013", "Q02", value, at_minute(1), n)]
        revisions += [(series_id, "2013", "Q02", 9.0, at_minute(0), 10 + n)]
    expected = [(series_id, "2013", 5.0, "2014", -1.0) for series_id in withdrawals]
    assert_same_rows(compute_changes(spark, rows, revisions), expected)


def test_null_keys_and_empty_tables_yield_no_best_year(spark):
    rows = [
        (None, "2013", "Q01", 9.0),
        ("A", None, "Q01", 9.0),
        ("A", "2013", None, 9.0),
    ]
    revisions = [
        (*row, at_minute(0), n)
        for n, row in enumerate([*rows, ("A", "2014", "Q01", 1.0)])
    ]
    for archive_rows in (rows, []):
        assert_same_rows(
            compute_changes(spark, archive_rows, revisions),
            [("A", None, None, "2014", 1.0)],
        )
    assert_same_rows(compute_changes(spark, [("A", "2013", "Q01", 1.0)], []), [])
