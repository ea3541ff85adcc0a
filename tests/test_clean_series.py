"""Tests that the single-series report uses data skipping and includes rows added after publishing."""

from pathlib import Path

import pyarrow.parquet as pq

from statmill.plans.archive import publish_clean_series
from statmill.plans.reports import series_population_report
from tests.support import (
    add_rows,
    at_minute,
    get_executed_plan,
    collect_rows,
    session_settings,
)

POPULATION = [
    ("population.json", at_minute(0), '{"data": [{"Year": 2013, "Population": 100}]}')
]
SMALL_ROW_GROUPS = {
    "parquet.block.size": "8192",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def count_scanned_rows(spark, df, directory):
    """Run the query and count the rows output by its scans of `directory`, before any filter."""
    df.collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    execution_id = status_store.executionsList().last().executionId()
    values = status_store.executionMetrics(execution_id)
    nodes = status_store.planGraph(execution_id).allNodes()
    values_by_id = dict(
        entry.split(" -> ", 1) for entry in values.mkString("\0").split("\0")
    )
    plan_nodes = (nodes.apply(index) for index in range(nodes.size()))
    scan_metrics = [node.metrics() for node in plan_nodes if directory in node.desc()]
    metrics = (
        group.apply(index) for group in scan_metrics for index in range(group.size())
    )
    accumulator_ids = [
        m.accumulatorId() for m in metrics if m.name() == "number of output rows"
    ]
    return sum(
        int(values_by_id[str(acc_id)].replace(",", "")) for acc_id in accumulator_ids
    )


def test_equality_predicate_is_pushed_down_and_skips_row_groups(
    spark, sample_dir, output_dir
):
    with session_settings(spark, SMALL_ROW_GROUPS):
        n_rows = publish_clean_series(
            spark, sample_dir, output_dir, "clustered"
        ).count()
    footers = [
        pq.read_metadata(f) for f in sorted(Path(output_dir).glob("tables/*/*/part-*"))
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    id_stats = [group.column(0).statistics for group in row_groups]
    bounds = [
        bound.encode()
        for stats in id_stats
        if stats.has_min_max
        for bound in (stats.min, stats.max)
    ]
    assert len(row_groups) > 20 and bounds == sorted(bounds)

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        report_df = series_population_report(spark, sample_dir, output_dir=output_dir)
        assert (
            0
            < count_scanned_rows(spark, report_df, "tables/clean_series")
            < n_rows / 10
        )
        assert "EqualTo(series_id,PRS30006032)" in get_executed_plan(report_df)
    assert (
        collect_rows(report_df)
        == collect_rows(series_population_report(spark, sample_dir))
        != []
    )


def test_detects_files_added_or_deleted_after_publishing(
    spark, data_dir, output_dir, caplog
):
    def append_file(value):
        add_rows(data_dir, series_rows=[(" A ", "2013", "Q01", value, None, "f")] * 2)

    def get_report_values():
        report_df = series_population_report(
            spark, data_dir, "A", output_dir=output_dir
        )
        return [row.value for row in report_df.collect()]

    add_rows(data_dir, population_file=POPULATION)
    append_file("1")
    (first_file,) = Path(data_dir, "series_rows.parquet").iterdir()
    assert get_report_values() == [1, 1]
    publish_clean_series(spark, data_dir, output_dir, "growing")
    append_file("2")
    assert get_report_values() == [1, 1, 2, 2] and "out of date" not in caplog.text
    first_file.unlink()
    assert get_report_values() == [2, 2] and "out of date" in caplog.text


def test_catalog_table_is_used_only_for_its_source_archive(spark, tmp_path):
    def build_report(data_dir):
        return series_population_report(spark, data_dir, "A", schema="shared")

    source_dir, other_dir = (
        add_rows(
            tmp_path / value,
            series_rows=[("A", "2013", "Q01", value, None, "f")],
            population_file=POPULATION,
        )
        for value in "12"
    )
    publish_clean_series(spark, source_dir, str(tmp_path / "my output"), "shared")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            count_scanned_rows(spark, build_report(source_dir), "tables/clean_series")
            == 1
        )
    assert [
        build_report(data_dir).first().value for data_dir in (source_dir, other_dir)
    ] == [1, 2]


def test_skewed_series_is_split_across_files(spark, data_dir, output_dir):
    add_rows(data_dir, series_rows=[("A", "2013", "Q01", "1", None, "f")] * 3000)
    with session_settings(spark, SMALL_ROW_GROUPS):
        assert (
            len(
                publish_clean_series(
                    spark, data_dir, output_dir, "crowded"
                ).inputFiles()
            )
            == 4
        )
