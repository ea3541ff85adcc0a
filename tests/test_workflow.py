"""Integration tests for the four workflow tasks: execution order, outputs and restarts."""

import json
from pathlib import Path
from urllib.request import urlopen

import pytest

from statmill.errors import LoadError, OutageError
from statmill.models.registry import ModelRegistry
from statmill.plans import workflow
from statmill.plans.inputs import model_versions
from statmill.plans.mirror import plan_mirror_sync
from statmill.plans.plain_files import report_from_files
from statmill.plans.population import (
    export_population_snapshots,
    extract_population_snapshot,
)
from statmill.sources.transports import HttpTransport
from statmill.storage.filesystem import Folder
from statmill.storage.mirror import Mirror
from statmill.storage.scratch import shared_folder
from statmill.storage.snapshots import SnapshotStore
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    at_minute,
    collect_rows,
    sorted_rows,
    stop_before_writing,
)

DIRECTORY_URL = "https://data.example.org/pub/pr/"
HOME_URL = "https://api.example.org/population?nation=0"
INDEX_HTML = '<a href="../"><a href="pr.data.0.Current"><a href="pr.data.1.History">'
CURRENT_FILE_CONTENT = b"series_id \tyear\tperiod\tvalue\nPRS30006032\t2013\tQ01\t1.5\nPRS30006032\t2014\tQ02\t2\n"
POPULATION_BODY = json.dumps(
    {"data": [{"Year": 2013, "Population": 100}, {"Year": 2014, "Population": 120}]}
)
MODEL_TABLES = {
    "model_versions": [("m", "9", at_minute(0), None)],
    "model_weights": [("m", "1", "great", 1.0)],
}
EXPECTED_BEST_YEAR = [("PRS30006032", "2014", 2.0)]


def record_sources(data_dir, home_body=POPULATION_BODY):
    return add_rows(
        data_dir,
        index_pages=[(1, DIRECTORY_URL, at_minute(0), 200, INDEX_HTML)],
        file_responses=[
            (
                1,
                DIRECTORY_URL + "pr.data.0.Current",
                at_minute(0),
                200,
                CURRENT_FILE_CONTENT,
            )
        ],
        api_responses=[
            (1, HOME_URL, at_minute(0), 200, home_body),
            (2, HOME_URL + "7", at_minute(0), 200, "{}"),
        ],
        **MODEL_TABLES,
    )


def registered_versions(spark, output_dir):
    return sorted_rows(
        ModelRegistry(Workspace(spark, output_dir)).versions().select("version")
    )


def test_restart_completes_without_redownloading(spark, data_dir, output_dir):
    record_sources(data_dir)
    with stop_before_writing("tables/best_year"):
        workflow.run_workflow(spark, data_dir, output_dir, schema="restarted")
    assert registered_versions(spark, output_dir) == []

    # The source now fails, so the file can only come from the first run.
    add_rows(
        data_dir,
        file_responses=[
            (2, DIRECTORY_URL + "pr.data.0.Current", at_minute(1), 500, b"")
        ],
    )
    report = workflow.run_workflow(spark, data_dir, output_dir, schema="restarted")
    assert collect_rows(report) == EXPECTED_BEST_YEAR
    assert collect_rows(spark.table("restarted.best_year")) == EXPECTED_BEST_YEAR
    assert spark.table("restarted.population_stats").first().mean_population == 110
    assert collect_rows(spark.table("restarted.series_population")) == [
        ("PRS30006032", "2013", "Q01", 1.5, 100)
    ]
    assert registered_versions(spark, output_dir) == [("10",)]
    assert sorted_rows(
        model_versions(spark, data_dir, output_dir).select("version")
    ) == [
        ("10",),
        ("9",),
    ]


def test_failed_task_skips_downstream_tasks(spark, data_dir, output_dir):
    with pytest.raises(LoadError, match="no snapshot"):
        workflow.run_workflow(
            spark, record_sources(data_dir, home_body="<html>"), output_dir
        )
    assert Mirror(Workspace(spark, output_dir)).files().count() == 1
    assert not Path(output_dir, "tables").exists()
    assert not Path(output_dir, "models").exists()


def test_outage_fails_workflow_only_when_on_error_is_raise(spark, data_dir, output_dir):
    def run(**options):
        return workflow.run_workflow(
            spark, data_dir, output_dir, schema="outage", **options
        )

    # One listed file has no response, which does not count as an outage.
    record_sources(data_dir)
    assert collect_rows(run(on_error="raise")) == EXPECTED_BEST_YEAR
    add_rows(
        data_dir,
        index_pages=[
            (2, DIRECTORY_URL, at_minute(5), 503, ""),
            (3, DIRECTORY_URL, at_minute(6), None, None),
        ],
    )
    with pytest.raises(OutageError, match="pub/pr/.*no_answer"):
        run(on_error="raise")
    workspace = Workspace(spark, output_dir)
    expected_outages = [
        ("directory", DIRECTORY_URL, "no_answer", 2, at_minute(5), at_minute(0))
    ]
    assert collect_rows(workspace.snapshot("outages").read()) == expected_outages
    assert workspace.snapshot("tables/best_year").version() == 1
    assert registered_versions(spark, output_dir) == [("10",)]
    assert (
        collect_rows(spark.table("outage.best_year"))
        == collect_rows(run())
        == EXPECTED_BEST_YEAR
    )


def test_outage_error_reports_all_failed_sources(spark, data_dir):
    urls = [f"{HOME_URL}{i:02}" for i in range(19)]
    responses = [
        (i, url, at_minute(0), 500 if i else None, "") for i, url in enumerate(urls)
    ]
    add_rows(data_dir, index_pages=[], landed_files=[], api_responses=responses)
    with pytest.raises(OutageError, match="18 http_error, 1 no_answer") as exc_info:
        workflow.stop_on_source_outage(spark, data_dir, on_error="raise")
    assert all(f"{url}: " in str(exc_info.value) for url in urls)
    assert sorted(row.url for row in exc_info.value.outages.collect()) == urls
    assert sorted_rows(spark.read.parquet(exc_info.value.path)) == sorted_rows(
        exc_info.value.outages
    )


@pytest.mark.parametrize(
    "job, most", [(workflow.run_workflow, 39), (workflow.register_model, 14)]
)
def test_spark_job_count_stays_within_limit(spark, sample_dir, output_dir, job, most):
    sc = spark.sparkContext
    sc.setJobGroup(output_dir, "counted")
    try:
        job(spark, sample_dir, output_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(output_dir)) <= most


def test_workflow_cleans_up_scratch_data(spark, data_dir, output_dir, monkeypatch):
    # Use an isolated subdirectory because other applications may write to the shared folder concurrently.
    isolated_dir = f"{shared_folder(spark)}/{spark.sparkContext.applicationId}-tidy"
    monkeypatch.setattr(
        "statmill.storage.scratch.shared_folder", lambda _: isolated_dir
    )
    report = workflow.run_workflow(
        spark, record_sources(data_dir), output_dir, schema="tidy"
    )
    scratch = Folder(spark, f"{isolated_dir}/statmill")
    assert scratch.exists() and not set(scratch.names())
    assert collect_rows(report) == EXPECTED_BEST_YEAR


def test_report_from_files_reads_exported_snapshot(
    spark, tmp_path, data_dir, output_dir, caplog
):
    record_sources(
        data_dir, home_body=json.dumps(json.loads(POPULATION_BODY), indent=2)
    )
    export_population_snapshots(spark, data_dir, output_dir)
    add_rows(
        data_dir,
        api_responses=[
            (3, HOME_URL, at_minute(1), 200, "{"),
            (4, "dead", at_minute(1), 500, "{}"),
        ],
    )
    with stop_before_writing("population_export"):
        export_population_snapshots(spark, data_dir, output_dir)
    exported_rows = sorted_rows(
        export_population_snapshots(spark, data_dir, output_dir)
    )
    assert [
        (url, response_id, json.loads(line), n_records)
        for url, response_id, line, n_records in exported_rows
    ] == [
        (HOME_URL, 1, json.loads(POPULATION_BODY), 2),
        (HOME_URL + "7", 2, {}, None),
    ]
    assert "without a snapshot: 1" in caplog.text

    (tmp_path / "series.tsv").write_bytes(CURRENT_FILE_CONTENT)
    snapshot_path = (
        extract_population_snapshot(spark, output_dir, HOME_URL).first().path
    )
    reports = report_from_files(
        spark, str(tmp_path / "series.tsv"), snapshot_path, schema="exported"
    )
    assert reports.filter("report = 'stats'").first().mean_population == 110


def test_falls_back_to_landed_snapshot_when_api_fails(spark, data_dir, output_dir):
    record_sources(data_dir, home_body="<html>")
    add_rows(
        data_dir, population_file=[("population.json", at_minute(0), POPULATION_BODY)]
    )
    assert (
        collect_rows(workflow.run_workflow(spark, data_dir, output_dir, "stand_in"))
        == EXPECTED_BEST_YEAR
    )
    assert spark.table("stand_in.population_stats").first().mean_population == 110


def test_ingestion_sets_up_storage_and_is_idempotent(spark, data_dir, output_dir):
    record_sources(data_dir)
    for n_added in (1, 0):
        summary = workflow.ingest_sources(spark, data_dir, output_dir, schema="landed")
        assert sorted_rows(summary) == [
            ("api", HOME_URL, True, None, None, 1),
            ("api", HOME_URL + "7", True, None, None, 1),
            ("directory", DIRECTORY_URL, True, n_added, 0, 1),
        ]
    assert spark.catalog.databaseExists("landed")
    assert SnapshotStore(Workspace(spark, output_dir)).read().count() == 2


def test_standalone_tasks_use_upstream_outputs(spark, data_dir, output_dir):
    record_sources(data_dir)
    add_rows(
        data_dir,
        landed_files=[
            (
                DIRECTORY_URL,
                "stale.data.0.Current",
                at_minute(0),
                CURRENT_FILE_CONTENT * 2,
            )
        ],
    )
    workflow.ingest_sources(spark, data_dir, output_dir)
    reports = workflow.analytics_reports(spark, data_dir, output_dir)
    assert collect_rows(reports.select("report", "value", "mean_population")) == [
        ("best_year", 2.0, None),
        ("joined", 1.5, None),
        ("stats", None, 110.0),
    ]
    plan = plan_mirror_sync(spark, data_dir, output_dir).select(
        "n_landed", "n_new", "n_stale"
    )
    assert collect_rows(plan) == [(1, 1, 0)]


def test_reports_warn_when_no_rows_load(spark, data_dir, caplog):
    add_rows(
        data_dir,
        landed_files=[],
        population_file=[("population.json", at_minute(0), POPULATION_BODY)],
    )
    assert collect_rows(
        workflow.analytics_reports(spark, data_dir).select("report")
    ) == [("stats",)]
    assert "No rows were loaded" in caplog.text


def test_live_workflow_fetches_sources_via_transport(
    spark, tmp_path, data_dir, output_dir
):
    content_by_url = {
        DIRECTORY_URL: INDEX_HTML.encode(),
        DIRECTORY_URL + "pr.data.0.Current": CURRENT_FILE_CONTENT,
        HOME_URL: POPULATION_BODY.encode(),
    }
    for i, content in enumerate(content_by_url.values()):
        (tmp_path / str(i)).write_bytes(content)
    file_uri_by_url = {
        url: (tmp_path / str(i)).as_uri() for i, url in enumerate(content_by_url)
    }

    def open_url(request, timeout):
        return urlopen(
            file_uri_by_url.get(request.full_url, "file:///nowhere"), timeout=timeout
        )

    report = workflow.run_live_workflow(
        spark,
        add_rows(data_dir, **MODEL_TABLES),
        output_dir,
        directory_urls=[DIRECTORY_URL],
        population_url=HOME_URL,
        transport=HttpTransport(partitions=2, attempts=1, open_url=open_url),
    )
    assert collect_rows(report) == EXPECTED_BEST_YEAR
