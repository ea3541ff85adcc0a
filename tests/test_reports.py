"""Report tests beyond row-set comparisons: ordering, parameters, errors and query plans."""

import json
import re

import pytest

from statmill.errors import LoadError
from statmill.jobs import JOBS
from statmill.operators import reports
from statmill.plans.inputs import read_archive
from statmill.plans.population import population_stats
from statmill.plans.reports import best_year, series_population_report
from statmill.plans.workflow import analytics_reports
from tests.support import (
    add_rows,
    assert_same_rows,
    at_minute,
    make_df,
    get_executed_plan,
    collect_rows,
)

CLEAN_SCHEMA = "series_id string, year string, period string, value double"


def snapshot(*records):
    body = json.dumps(
        {
            "data": [
                {"Year": year, "Population": population} for year, population in records
            ]
        }
    )
    return [("population.json", at_minute(0), body)]


def test_best_year_is_ordered_by_series_with_null_first(spark, hostile_dir):
    series_ids = [row[0] for row in collect_rows(best_year(spark, hostile_dir))]
    assert series_ids == [None, *sorted(series_ids[1:])]


def test_best_year_does_not_depend_on_partitioning(spark, hostile_dir):
    archive_df = read_archive(spark, hostile_dir)
    assert_same_rows(
        reports.best_year(archive_df.repartition(7)),
        collect_rows(reports.best_year(archive_df)),
    )


def test_floating_point_error_does_not_affect_tie_breaking(spark):
    rows = [
        ("A", "2014", "Q01", 0.1),
        ("A", "2014", "Q02", 0.2),
        ("A", "2013", "Q01", 0.3),
    ]
    assert collect_rows(reports.best_year(make_df(spark, rows, CLEAN_SCHEMA))) == [
        ("A", "2013", 0.3)
    ]


def test_joined_report_filters_by_series_and_period_and_sorts_newest_first(
    spark, data_dir, either_route
):
    keys = [(" A ", "2013", "Q02"), ("A", "2015", "Q02"), ("A", "2014", "Q02")]
    keys += [("A", "2014", "Q01")]
    keys += [("AB", "2014", "Q02"), ("A", "2013.0", "Q02"), ("A", "2020", "Q02")]
    add_rows(
        data_dir,
        series_rows=[(*key, "1.5", None, "file") for key in keys],
        population_file=snapshot((2013, 100), (2014, None), (2015, 120), (2015, 121)),
    )
    report_df = series_population_report(spark, data_dir, series_id="A", period="Q02")
    assert collect_rows(report_df.select("year", "population")) == [
        ("2015", 120),
        ("2015", 121),
        ("2014", None),
        ("2013", 100),
    ]


def test_combined_reports_preserve_each_reports_row_order(spark, hostile_dir):
    rows = analytics_reports(spark, hostile_dir).collect()
    series_ids = [row.series_id for row in rows if row.report == "best_year"]
    years = [row.year for row in rows if row.report == "joined"]
    assert series_ids == [None, *sorted(series_ids[1:])]
    assert len(set(years)) > 1 and years == sorted(years, reverse=True)


def test_population_stats_returns_one_null_row_for_empty_snapshot(spark, data_dir):
    add_rows(data_dir, population_file=snapshot())
    assert collect_rows(population_stats(spark, data_dir)) == [(None, None)]


@pytest.mark.parametrize(
    ("bodies", "complaint"),
    [
        ([], "no snapshot"),
        (['{"data": ['], "not complete JSON"),
        (["{}"], "no 'data' array"),
    ],
)
def test_missing_or_malformed_snapshot_raises_load_error(
    spark, data_dir, bodies, complaint
):
    add_rows(
        data_dir,
        population_file=[("population.json", at_minute(0), body) for body in bodies],
    )
    with pytest.raises(LoadError, match=complaint):
        population_stats(spark, data_dir)


def test_missing_table_raises_load_error(spark, data_dir):
    with pytest.raises(LoadError, match="series_rows"):
        best_year(spark, data_dir)


def test_best_year_prunes_columns_and_reduces_before_each_shuffle(spark, sample_dir):
    plan = get_executed_plan(best_year(spark, sample_dir))
    assert "ReadSchema: struct<series_id:string,year:string,value:string>" in plan
    assert "partial_sum" in plan
    assert "1, Partial" in plan and "WindowGroupLimit" in plan


def test_joined_report_pushes_down_filter_and_broadcasts_population(spark, sample_dir):
    plan = get_executed_plan(series_population_report(spark, sample_dir))
    assert "StringContains(series_id,PRS30006032)" in plan
    assert "BroadcastHashJoin" in plan


def test_population_above_size_threshold_is_not_broadcast(
    spark, sample_dir, spread_out
):
    assert "Broadcast" not in get_executed_plan(
        series_population_report(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "best_year",
        "population_stats",
        "extract_links",
        "check_api_responses",
        "sentiment_drift",
    ],
)
def test_parsing_and_scoring_stay_in_the_jvm(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert not re.findall(
        "EvalPython|MapInArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )
