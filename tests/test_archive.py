"""Tests for publishing, exporting, sampling and revising the archive."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmill.operators import estimates
from statmill.operators.cleaning import clean_series
from statmill.plans import archive
from statmill.storage.observations import ObservationStore
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    assert_same_rows,
    at_minute,
    make_df,
    collect_rows,
    session_settings,
    sorted_rows,
    stop_before_writing,
)


def make_row(series_id, year="2013", period="Q01", value="1"):
    return series_id, year, period, value, None, "file"


def make_revision(revision_id, minute, series_id, value):
    return revision_id, series_id, "2013", "Q01", value, None, at_minute(minute)


def test_strict_publish_failure_leaves_published_table_unchanged(
    spark, data_dir, output_dir
):
    def publish(**options):
        return archive.publish_clean_series(
            spark, data_dir, output_dir, "cleaned", **options
        )

    add_rows(data_dir, series_rows=[make_row(" A ", value=" +2.0")])
    publish(strict=True)
    add_rows(data_dir, series_rows=[make_row("B", value="(NA)")])
    with pytest.raises(Exception, match="Unreadable value"):
        publish(strict=True)
    assert collect_rows(spark.table("cleaned.clean_series")) == [
        make_row("A", value=2.0)
    ]
    published_df = publish()
    assert sorted_rows(published_df) == [
        make_row("A", value=2.0),
        make_row("B", value=None),
    ]
    assert sorted_rows(clean_series(published_df)) == sorted_rows(published_df)


def test_export_is_globally_sorted_across_part_files(spark, data_dir, output_dir):
    def export():
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            archive.export_sorted_series(spark, data_dir, output_dir)
        export_dir = Path(Workspace(spark, output_dir).snapshot("export").location())
        return [
            file.read_text().splitlines() for file in sorted(export_dir.glob("part-*"))
        ]

    add_rows(
        data_dir,
        series_rows=[
            make_row("B", "2013"),
            make_row("B", None),
            make_row("B", "2014"),
            make_row(None),
        ],
    )
    export()
    add_rows(data_dir, series_rows=[make_row("A ", value=" 2")] * 60)
    files = export()
    assert {lines[0] for lines in files} == {"series_id\tyear\tperiod\tvalue"}
    assert [line for lines in files for line in lines[1:]] == [
        "\t2013\tQ01\t1.0",
        *["A\t2013\tQ01\t2.0"] * 60,
        "B\t2014\tQ01\t1.0",
        "B\t2013\tQ01\t1.0",
        "B\t\tQ01\t1.0",
    ]
    assert max(map(len, files)) < 40, "equal rows should not all go to one task"


def test_sampling_deterministically_selects_ten_percent_of_whole_series(
    spark, tmp_path
):
    def sample(name, n_series, step):
        rows = [
            make_row(f"S{n}" + " " * padding)
            for n in range(n_series)
            for padding in range(n % 3 + 1)
        ]
        data_dir = add_rows(
            tmp_path / name, series_rows=[*rows[::step], make_row(None)]
        )
        return dict(collect_rows(archive.sample_series(spark, data_dir)))

    sampled = sample("all", 4000, 1)
    assert abs(len(sampled) - 400) <= 1.2 * math.sqrt(4000) + 1
    assert all(
        n_rows == int(series_id[1:]) % 3 + 1 for series_id, n_rows in sampled.items()
    )
    assert sample("fewer", 2000, -1) == {
        k: n for k, n in sampled.items() if int(k[1:]) < 2000
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    unsorted_values = [(n * 7919 % 30011) ** 2 / 8 for n in range(30_000)]
    values = {2013: unsorted_values, 2014: [5.0], 2015: [1.0, 2.0]}
    rows = [
        make_row(None, str(year), value=str(v)) for year in values for v in values[year]
    ]
    rows += [
        make_row("A", "2016", value="NaN"),
        make_row("A", "13"),
        make_row("A", "2014", value="Infinity"),
    ]
    for part in range(3):
        add_rows(data_dir, series_rows=rows[part::3])
    quantile_rows = archive.approx_value_quantiles(spark, data_dir).collect()
    assert {r.year: r.n_values for r in quantile_rows} == {
        year: len(v) for year, v in values.items()
    }
    for r in quantile_rows:
        sorted_values = sorted(values[r.year])
        for probability, estimate in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            rank = sorted_values.index(estimate) + 1
            assert abs(rank - probability * r.n_values) <= 0.001 * r.n_values + 1


def test_approx_distinct_series_is_within_tolerance_and_ignores_duplicates(spark):
    year = (
        F.when(F.col("id") < 3, "2012")
        .when(F.col("id") < 50_000, "2013")
        .otherwise("2014")
    )
    series_id = (F.col("id") % 90_000).cast("string")
    df = spark.range(120_000).select(series_id.alias("series_id"), year.alias("year"))
    actual = {
        year: (n, estimate)
        for year, n, estimate in collect_rows(estimates.estimate_distinct_series(df))
    }
    exact = {
        2012: (3, 3),
        2013: (49_997, 49_997),
        2014: (70_000, 70_000),
        None: (120_000, 90_000),
    }
    assert actual == {
        year: (n, pytest.approx(d, rel=0.05)) for year, (n, d) in exact.items()
    }
    doubled_result_df = estimates.estimate_distinct_series(df.union(df).repartition(5))
    assert {
        year: (n / 2, estimate) for year, n, estimate in collect_rows(doubled_result_df)
    } == actual


def test_approx_distinct_series_returns_zero_counts_without_valid_rows(spark, data_dir):
    add_rows(data_dir, series_rows=[make_row(None), make_row("A", "13")])
    assert collect_rows(archive.approx_distinct_series(spark, data_dir)) == [
        (None, 0, 0)
    ]


def test_upsert_revisions_is_idempotent_and_stores_rejected_rows(
    spark, hostile_dir, output_dir
):
    first_run_df = archive.upsert_revisions(spark, hostile_dir, output_dir)
    assert_same_rows(
        archive.upsert_revisions(spark, hostile_dir, output_dir),
        collect_rows(first_run_df),
    )
    rejected = Workspace(spark, output_dir).snapshot("rejected_rows").read().collect()
    assert all(None in (r.series_id, r.year, r.period) for r in rejected)
    assert set(Counter(r.revision_id is None for r in rejected)) == {True, False}


def test_stale_revision_and_interrupted_write_leave_store_unchanged(spark, output_dir):
    store = ObservationStore(Workspace(spark, output_dir))
    store.adopt(
        clean_series(make_df(spark, [make_row("A"), make_row("B")], "series_rows"))
    )

    def apply_revisions(*revisions):
        store.apply(clean_series(make_df(spark, revisions, "series_revisions")))

    def read_state():
        return sorted_rows(
            store.read().select("series_id", "value", "revision_id", "action")
        )

    apply_revisions(make_revision(1, 5, "A", "-"), make_revision(2, 5, "C", "3"))
    expected = [
        ("A", None, 1, "updated"),
        ("B", 1.0, None, "unchanged"),
        ("C", 3.0, 2, "inserted"),
    ]
    apply_revisions(make_revision(3, 4, "A", "9"))
    with stop_before_writing("observations"):
        apply_revisions(make_revision(4, 6, "A", "1"))
    assert read_state() == expected
    apply_revisions(make_revision(4, 6, "A", "1"))
    assert read_state() == [("A", 1.0, 4, "unchanged"), *expected[1:]]
