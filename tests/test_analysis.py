"""Tests for sigma clipping against a brute-force reference, and for forecast and cluster quality."""

import math
from collections import defaultdict
from itertools import product
from random import Random
from statistics import fmean, stdev

import numpy as np
import pytest

from statmill.definitions import prepend_shared_views
from statmill.operators.clipping import compute_clipped_stats
from statmill.operators.clustering import cluster_series
from statmill.operators.forecasting import forecast
from statmill.operators.quarterly import seasonally_adjust
from statmill.plans import analysis
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

CLEAN_SCHEMA = "series_id string, year string, period string, value double"
YEARS = range(2014, 2024)


def quarterly_rows(series_id, year, values):
    return [
        (series_id, str(year), f"Q0{n}", value) for n, value in enumerate(values, 1)
    ]


def read_observations(data_dir):
    query = prepend_shared_views(
        "SELECT series_id, year, quarter, value FROM quarter_values"
    )
    series = defaultdict(dict)
    for series_id, year, quarter, value in collect_rows(run_sql(query, data_dir)):
        series[series_id][year, quarter] = value
    return series


def sigma_clip(values):
    retained, n_passes = values, 0
    while len(retained) > 1:
        mean, threshold = fmean(retained), 3 * stdev(retained) + 0.000001
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, n_passes = inliers, n_passes + 1
    stddev = round(stdev(retained), 9) if len(retained) > 1 else None
    return (
        n_passes,
        len(retained),
        len(values) - len(retained),
        round(fmean(retained), 9),
        stddev,
    )


def test_clipping_matches_brute_force(spark, either_route):
    rng = Random(0)
    series = {
        "single": [4.0],
        "pair": [1.0, 1e6],
        "constant": [0.1] * 30,
        "large constant": [1e12 + 0.1] * 30,
        "constant but one": [0.1] * 30 + [0.2],
        "peeled": [rng.random() for _ in range(40)] + [20.0**n for n in range(1, 6)],
        "far from zero": [1e9 + rng.randrange(8) for _ in range(50)] + [0.0],
        "heavy tails": [round(rng.gauss(0, 1) / rng.random(), 1) for _ in range(400)],
    }
    rows = [(name, value) for name, values in series.items() for value in values]
    rows += [
        (None, 1.0),
        ("single", None),
        ("single", math.nan),
        ("no number", math.inf),
    ]
    result_df = compute_clipped_stats(
        make_df(spark, rows, "series_id string, value double")
    )
    assert_same_rows(
        result_df, [(name, *sigma_clip(values)) for name, values in series.items()]
    )


def test_forecasts_outperform_seasonal_naive_baseline(spark, sample_dir):
    series = read_observations(sample_dir)
    forecasts = collect_rows(analysis.forecast_series(spark, sample_dir))
    complete_ids = [
        s
        for s, values in series.items()
        if all((2022, q) in values for q in range(1, 5))
    ]
    assert sorted(row[:2] for row in forecasts) == list(
        product(sorted(complete_ids), range(1, 5))
    )
    errors, naive_errors = [], []
    for series_id, quarter, predicted, actual in forecasts:
        values = series[series_id]
        assert math.isfinite(predicted) and actual == values.get((2023, quarter))
        scale = fmean(abs(value) for (year, _), value in values.items() if year < 2023)
        if actual is not None and scale:
            errors.append(abs(predicted - actual) / scale)
            naive_errors.append(abs(values[2022, quarter] - actual) / scale)
    assert fmean(errors) < fmean(naive_errors)


def test_forecasts_are_finite_with_no_target_year_leakage(spark):
    rng = Random(0)
    history = [
        row
        for n in range(30)
        for year in range(2016, 2023)
        for row in quarterly_rows(
            f"S{n}", year, [year - 2000 + q + rng.random() for q in range(4)]
        )
    ]
    history += quarterly_rows("zeros", 2022, [0.0] * 4) + quarterly_rows(
        "gap", 2022, [1.0, None, 1.0, 1.0]
    )
    history += [
        row
        for year in (2020, 2021, 2022)
        for row in quarterly_rows("huge", year, [1.7e308] * 4)
    ]
    holdout = [
        row for n in range(30) for row in quarterly_rows(f"S{n}", 2023, [-1e6] * 4)
    ]
    baseline = collect_rows(
        forecast(make_df(spark, history, CLEAN_SCHEMA), 2023).drop("actual")
    )
    assert len(baseline) == 32 * 4 and all(math.isfinite(row[2]) for row in baseline)
    assert_same_rows(
        forecast(make_df(spark, history + holdout, CLEAN_SCHEMA), 2023).drop("actual"),
        baseline,
    )


def test_earliest_years_affect_fit_even_with_few_training_examples(spark):
    recent_rows = [
        row
        for n in range(3)
        for row in quarterly_rows("S", 2020 + n, [10.0 + 2 * n] * 4)
    ]
    # A separate, much older series whose growth doubles every year.
    early_rows = [
        row for n in range(6) for row in quarterly_rows("old", 1995 + n, [2.0**n] * 4)
    ]
    recent_only_forecast, full_history_forecast = (
        forecast(make_df(spark, rows, CLEAN_SCHEMA), 2023).first().forecast
        for rows in (recent_rows, recent_rows + early_rows)
    )
    assert full_history_forecast > recent_only_forecast + 0.5


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample_dir):
    profiles = {}
    for series_id, values in read_observations(sample_dir).items():
        yearly_values = [
            [value for (y, _), value in values.items() if y == year] for year in YEARS
        ]
        if (
            all(yearly_values)
            and np.ptp(means := np.array(list(map(fmean, yearly_values)))) >= 0.000001
        ):
            profiles[series_id] = (means - means.mean()) / means.std()
    series_ids, clusters, distances = zip(
        *collect_rows(analysis.cluster_series(spark, sample_dir))
    )
    assert sorted(series_ids) == sorted(profiles) and set(clusters) == set(range(5))

    points = np.array([profiles[series_id] for series_id in series_ids])

    def compute_centroid_distances(labels):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.linalg.norm(points[:, None] - np.array(centroids), axis=2)

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    centroid_distances = compute_centroid_distances(np.array(clusters))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98
    assert np.square(distances).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(20))
    )


@pytest.mark.parametrize("n_rising", [0, 1, 3, 12])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, n_rising):
    rows = [
        row
        for year in YEARS
        for name, value in [
            ("flat", 1.0),
            *((f"S{n}", year * 10.0**n) for n in range(n_rising)),
        ]
        for row in quarterly_rows(name, year, [value])
    ]
    rows += quarterly_rows("short", 2014, [1.0]) + quarterly_rows("short", 2015, [2.0])
    result_df = cluster_series(make_df(spark, rows, CLEAN_SCHEMA), 2014, 2023, 5).drop(
        "cluster"
    )
    assert_same_rows(result_df, [(f"S{n}", 0.0) for n in range(n_rising)])


def test_linear_trend_with_fixed_seasonality_is_decomposed_exactly(spark):
    seasonal = [3.0, -1.0, 0.0, -2.0]
    time_steps = [*range(9), *range(10, 14)]
    rows = [
        ("A", str(2020 + t // 4), f"Q0{t % 4 + 1}", 2.0 * t + seasonal[t % 4])
        for t in time_steps
    ]
    rows += [
        ("A", "2020", "Q01", -50.0),
        ("A", "2020", "Q05", 9.0),
        ("short", "2020", "Q01", 1.0),
    ]
    trends = {t: 2.0 * t for t in range(2, 7)}
    expected = [
        ("A", 2020 + t // 4, t % 4 + 1, row[3], trends.get(t), seasonal[t % 4], 2.0 * t)
        for t, row in zip(time_steps, rows)
    ]
    expected.append(("short", 2020, 1, 1.0, None, None, None))
    assert_same_rows(seasonally_adjust(make_df(spark, rows, CLEAN_SCHEMA)), expected)
