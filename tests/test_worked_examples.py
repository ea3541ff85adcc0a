"""Tests comparing job output on a small synthetic dataset with hand-computed results."""

import hashlib
import json
from math import exp, nan, sqrt

import pytest

from statmill.jobs import JOBS
from statmill.models.weights import DEFAULT_MODEL
from tests.support import add_rows, assert_same_rows, at_minute


def make_envelope(*records):
    return json.dumps(
        {"data": [{"Year": year, "Population": n} for year, n in records]}
    )


def make_index_page(*hrefs):
    return "".join(f'<a href="{href}">' for href in hrefs)


def score(logit):
    return 1 / (1 + exp(-abs(logit)))


CELLS = [
    *(("A", "2013", f"Q0{n}", value) for n, value in enumerate("12343", 1)),
    *(("A", "2014", f"Q0{n}", value) for n, value in enumerate("4321", 1)),
    ("A", "2018", "Q01", "7"),
    ("A", "2019", "Q01", "-"),
    ("B", "2013", "Q01", "14"),
    ("B", "2014", "Q01", "NaN"),
    ("B", "2019", "Q01", "14"),
    ("B", "FY13", "Q1", " "),
    ("C", None, "Q01", "2"),
    (None, "2013", "Q01", "5"),
]
REVISIONS = [
    (1, "A", "2018", "9", 0),
    (2, "A", "2018", "20", 0),
    (2, "A", "2018", "20", 0),
    (3, "A", "2018", "20.0", 1),
    (4, "B", "2013", "-", 1),
    (5, "B", "2013", "", 2),
    (7, "D", "2020", "2", 2),
    (9, "D", "2020", "1", 0),
    (8, None, "2020", "1", 0),
]
POPULATION_BODY = make_envelope(
    (2013, 100),
    ("2013", "200.7"),
    (2014, 400),
    (2018, 600),
    (2019, 0),
    (2020, 5),
    (None, 1),
)
MALFORMED_FILE = b"series_id\tyear\tperiod\t value \r\n\r\nA\t2013\tQ01\tx\nA\t2013\nA\t2013\tQ01\t \n"
TABLES = {
    "series_rows": [
        *((*fields, None, "f1") for fields in CELLS),
        (" A ", "2013", "Q01", " +1 ", None, "f2"),
    ],
    "series_revisions": [
        (revision_id, series_id, year, "Q01", value, None, at_minute(minute))
        for revision_id, series_id, year, value, minute in REVISIONS
    ],
    "population_file": [("population.json", at_minute(0), POPULATION_BODY)],
    "api_responses": [
        (1, "u", at_minute(0), 200, make_envelope((2013, 10), (2013, 30), (2018, 5))),
        (2, "u", at_minute(1), 500, make_envelope((2013, 99))),
        (3, "u", at_minute(2), 200, make_envelope((2013, None), (2018, 5))),
        (
            4,
            "u",
            at_minute(2),
            200,
            make_envelope((2012, 1), (2013, 10), (2018, 20), (2018, 30), (2019, 1)),
        ),
        (5, "u", at_minute(3), 200, make_envelope((2013, 99))[:-1]),
        (6, "v", at_minute(0), None, None),
    ],
    "index_pages": [
        (1, "d/", at_minute(0), 200, make_index_page("a.1", "b.1")),
        (2, "d/", at_minute(1), 200, make_index_page("sub/")),
        (
            3,
            "d/",
            at_minute(1),
            200,
            make_index_page("/x/b.1?v=2", "b.1", "c&amp;d.1", "?C=N"),
        ),
        (4, "e/", at_minute(0), 200, make_index_page("a.1")),
        (5, "e/", at_minute(1), 404, make_index_page("z.1")),
    ],
    "file_responses": [
        (1, "flaky", at_minute(0), 500, b""),
        (2, "flaky", at_minute(1), 200, b""),
        (3, "flaky", at_minute(1), 200, None),
        (4, "flaky", at_minute(2), None, None),
        (5, "dead", at_minute(3), 400, b"no"),
        (6, "well", at_minute(1), 399, b""),
        (7, "well", at_minute(0), 404, b""),
    ],
    "landed_files": [
        ("d/", "b.data.1", at_minute(1), MALFORMED_FILE),
        ("d/", "a.data.1", at_minute(1), MALFORMED_FILE),
        ("c/", "copy.txt", at_minute(2), MALFORMED_FILE),
        ("d/", "empty.data.1", at_minute(0), b""),
        ("d/", "empty.txt", at_minute(0), b""),
        ("d/", "twice.data.1", at_minute(0), b"year\tyear\tVALUE\n1\t2\tx\n"),
    ],
    "model_weights": [
        (DEFAULT_MODEL, "1", "good", 1.0),
        (DEFAULT_MODEL, "9", "good", 5.0),
        (DEFAULT_MODEL, "10", "good", -0.5),
    ],
    "model_versions": [
        ("m", "2", at_minute(0), None),
        ("m", "10", at_minute(5), None),
        ("m", "9", at_minute(7), None),
    ],
    "serving_endpoints": [
        ("old", "m", "2"),
        ("new", "m", "10"),
        ("odd", "m", "latest"),
    ],
    "score_requests": [
        (1, "old", at_minute(4), ["Good, good", "good", None]),
        (1, "old", at_minute(4), ["Good, good", "good", None]),
        (2, "old", at_minute(5), [""]),
        (3, "Old", at_minute(9), None),
    ],
}

# Mean-centred sums of squares and cross products for series A's nine quarters.
TIME_TIME = 17.75
TIME_VALUE = 16.5
VALUE_VALUE = 28
SLOPE = TIME_VALUE / TIME_TIME

EXPECTED = {
    "yearly_totals": [
        ("A", "2013", 14.0, 6, 6),
        ("A", "2014", 10.0, 4, 4),
        ("A", "2018", 7.0, 1, 1),
        ("A", "2019", None, 1, 0),
        ("B", "2013", 14.0, 1, 1),
        ("B", "2014", nan, 1, 1),
        ("B", "2019", 14.0, 1, 1),
        ("B", "FY13", None, 1, 0),
        ("C", None, 2.0, 1, 1),
        (None, "2013", 5.0, 1, 1),
    ],
    "rank_years": [
        ("A", "2013", 14.0, 1),
        ("A", "2014", 10.0, 2),
        ("A", "2018", 7.0, 3),
        ("A", "2019", None, 4),
        ("B", "2014", nan, 1),
        ("B", "2013", 14.0, 2),
        ("B", "2019", 14.0, 3),
        ("B", "FY13", None, 4),
        ("C", None, 2.0, 1),
        (None, "2013", 5.0, 1),
    ],
    "top_series_per_year": [
        ("2013", 1, "A", 14.0),
        ("2013", 2, "B", 14.0),
        ("2014", 1, "B", nan),
        ("2014", 2, "A", 10.0),
        ("2018", 1, "A", 7.0),
        ("2019", 1, "B", 14.0),
    ],
    "best_complete_year": [("A", 2013, 10.0, 2, 0.0)],
    "series_range_stats": [("A", 11, 31 / 11, sqrt(348 / 110)), ("B", 1, 14.0, None)],
    "quarterly_wide_table": [
        ("A", 2013, 1.0, 2.0, 3.0, 4.0, 3.0, 0.5),
        ("A", 2014, 4.0, 3.0, 2.0, 1.0, None, None),
        ("A", 2018, 7.0, *[None] * 5),
        ("B", 2013, 14.0, *[None] * 5),
        ("B", 2019, 14.0, *[None] * 5),
    ],
    "missing_quarters": [("A", 2015, 1, 2017, 4, 12), ("B", 2013, 2, 2018, 4, 23)],
    "year_over_year_change": [
        ("A", 2013, 1, 1.0, None, None, None),
        ("A", 2013, 2, 2.0, None, None, None),
        ("A", 2013, 3, 3.0, None, None, None),
        ("A", 2013, 4, 4.0, None, None, 10.0),
        ("A", 2014, 1, 4.0, 1.0, 300.0, 13.0),
        ("A", 2014, 2, 3.0, 2.0, 50.0, 14.0),
        ("A", 2014, 3, 2.0, 3.0, -100 / 3, 13.0),
        ("A", 2014, 4, 1.0, 4.0, -75.0, 10.0),
        ("A", 2018, 1, 7.0, None, None, None),
        ("B", 2013, 1, 14.0, None, None, None),
        ("B", 2019, 1, 14.0, None, None, None),
    ],
    "fit_series_trends": [
        ("A", 9, SLOPE, 3 - SLOPE * 43 / 3, SLOPE * TIME_VALUE / VALUE_VALUE),
        ("B", 2, 0.0, 14.0, None),
    ],
    "duplicate_observations": [("A", "2013", "Q01", 2, 2, 1, 1.0, 1.0)],
    "check_series_rows": [("f1", 17, 1, 2, 1, 1, 1, 13), ("f2", 1, 0, 0, 0, 0, 0, 1)],
    "series_per_capita": [
        *(
            (
                series_id,
                "2013",
                f"Q0{quarter}",
                float(value),
                population,
                value * 1e6 / population,
            )
            for series_id, quarter, value in zip(
                [*"AAAAAAB", None], "11234511", [1, 1, 2, 3, 4, 3, 14, 5]
            )
            for population in (100, 200)
        ),
        *(
            ("A", "2014", f"Q0{n}", 5.0 - n, 400, (5 - n) * 2500.0)
            for n in (1, 2, 3, 4)
        ),
        ("B", "2014", "Q01", nan, 400, nan),
        ("A", "2018", "Q01", 7.0, 600, 7e6 / 600),
        ("A", "2019", "Q01", None, 0, None),
        ("B", "2019", "Q01", 14.0, 0, None),
    ],
    "best_year_per_capita": [
        ("A", "2013", 14.0, 200, 70_000.0),
        ("B", "2013", 14.0, 200, 70_000.0),
    ],
    "population_year_coverage": [
        ("2013", 8, 2, 2, 16, "multiplied"),
        ("2014", 5, 2, 1, 5, "matched"),
        ("2018", 1, 1, 1, 1, "matched"),
        ("2019", 2, 2, 1, 2, "matched"),
        ("2020", 0, 0, 1, 0, "no_series"),
        ("FY13", 1, 1, 0, 0, "no_population"),
        (None, 1, 1, 1, 0, "no_year"),
    ],
    "series_population_correlation": [("A", 3, 1.0), ("B", 2, None)],
    "revision_history": [
        ("A", "2018", "Q01", at_minute(0), None, 20.0),
        ("B", "2013", "Q01", at_minute(1), None, None),
        ("D", "2020", "Q01", at_minute(0), at_minute(2), 1.0),
        ("D", "2020", "Q01", at_minute(2), None, 2.0),
    ],
    "best_year_changes": [
        ("A", "2013", 13.0, "2018", 20.0),
        ("B", "2013", 14.0, "2019", 14.0),
        ("D", None, None, "2020", 2.0),
    ],
    "population_revisions": [
        (4, 2013, "u", at_minute(2), 30, 10),
        (4, 2018, "u", at_minute(2), 5, 30),
    ],
    "population_stats_by_nation": [("u", 3, 20.0, 10.0), ("v", 0, None, None)],
    "list_source_files": [("d/", "b.1", "d/b.1", 2), ("d/", "c&d.1", "d/c&d.1", 1)],
    "listing_changes": [
        (1, "a.1", "d/", at_minute(0), "added"),
        (1, "b.1", "d/", at_minute(0), "added"),
        (3, "a.1", "d/", at_minute(1), "removed"),
        (3, "c&d.1", "d/", at_minute(1), "added"),
        (4, "a.1", "e/", at_minute(0), "added"),
    ],
    "download_retry_queue": [
        ("flaky", 2, at_minute(1), None, at_minute(1)),
        ("dead", 1, at_minute(3), 400, None),
    ],
    "duplicate_landed_files": [
        (
            hashlib.sha256(MALFORMED_FILE).hexdigest(),
            3,
            2,
            2 * len(MALFORMED_FILE),
            "d/a.data.1",
        )
    ],
    "check_series_files": [
        ("d/", "a.data.1", 4, True, 3, 1, 1, "corrupt_rows"),
        ("d/", "b.data.1", 4, True, 3, 1, 1, "corrupt_rows"),
        ("d/", "empty.data.1", 0, False, 0, 0, 0, "no_rows"),
        ("d/", "twice.data.1", 3, False, 1, 0, 0, "no_value_column"),
    ],
    "series_file_layouts": [
        ("series_id|year|period|value", 2, 2, False, ""),
        ("year|year|VALUE", 1, 0, True, "series_id,period,value"),
        (None, 1, 0, False, "series_id,year,period,value"),
    ],
    "compare_model_versions": [
        (
            "old",
            "POSITIVE",
            "NEGATIVE",
            2,
            (score(2) + score(1)) / 2,
            (score(1) + score(0.5)) / 2,
        ),
        ("old", "POSITIVE", "POSITIVE", 1, 0.5, 0.5),
    ],
    "endpoint_version_lag": [
        ("old", "m", "2", True, 2, at_minute(5), 2, 1),
        ("new", "m", "10", True, 0, None, 0, 0),
        ("odd", "m", "latest", False, 0, None, 0, 0),
    ],
    "stop_on_source_outage": [
        ("api", "u", "invalid_json", 1, at_minute(3), at_minute(2)),
        ("api", "v", "no_answer", 1, at_minute(0), None),
        ("directory", "c/", "no_index", 0, None, None),
        ("directory", "e/", "http_error", 1, at_minute(1), at_minute(0)),
    ],
    "compact_mirror": [
        ("c/", 1, len(MALFORMED_FILE), 0, 0),
        ("d/", 0, 0, 5, 2 * len(MALFORMED_FILE) + 22),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return add_rows(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, example_dir, name):
    assert_same_rows(JOBS[name](spark, example_dir), EXPECTED[name])
