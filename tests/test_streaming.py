"""Tests that streaming jobs match batch results regardless of micro-batching or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from statmill.definitions import sql_definitions, prepend_shared_views
from statmill.jobs import JOBS
from statmill.operators.redelivery import drop_redelivered
from statmill.sources.tables import stream_table
from statmill.storage.workspace import Workspace
from statmill.streaming import ingestion, scoring, series
from tests.support import (
    add_rows,
    assert_same_rows,
    at_minute,
    collect_rows,
    run_sql,
    sorted_rows,
    stop_before_writing,
)

# Each job's streaming source table and the SQL for its expected side outputs (rejects or queues).
STREAMS = {
    "stream_new_files": (
        "index_pages",
        {"download_queue/*": "SELECT DISTINCT dir_url, name FROM page_files"},
    ),
    "stream_load_series_files": ("file_responses", {}),
    "stream_population_upsert": (
        "api_responses",
        {
            "rejected_responses": "SELECT response_id FROM judged_calls WHERE document IS NULL"
        },
    ),
    "stream_best_year": ("series_rows", {}),
    "stream_latest_observations": (
        "series_revisions",
        {
            "rejected_revisions": "SELECT revision_id FROM series_revisions "
            "WHERE series_id || year || period IS NULL"
        },
    ),
    "stream_series_population": ("series_revisions", {}),
    "stream_score_requests": (
        "score_requests",
        {
            "refused_requests/*": "SELECT request_id, status FROM routed_requests "
            "WHERE status <> 'ok'"
        },
    ),
    "stream_hourly_sentiment": ("score_requests", {}),
    "stream_endpoint_activity": ("score_requests", {}),
}


def drop_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between writing and committing."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_batching_do_not_change_results(
    spark, hostile_dir, data_dir, output_dir, name
):
    table, side_outputs = STREAMS[name]
    first_file, *remaining_files = sorted(
        Path(hostile_dir, f"{table}.parquet").iterdir()
    )
    shutil.copytree(
        hostile_dir,
        data_dir,
        ignore=shutil.ignore_patterns(*(f.name for f in remaining_files)),
    )
    JOBS[name](spark, data_dir, output_dir)
    drop_last_commit(output_dir)
    for file in remaining_files:
        shutil.copy(file, Path(data_dir, first_file.parent.name))

    result_df = JOBS[name](spark, data_dir, output_dir, max_files_per_batch=1)
    assert_same_rows(result_df, run_sql(sql_definitions()[name], hostile_dir))
    for subdir, query in side_outputs.items():
        expected = run_sql(prepend_shared_views(query), hostile_dir)
        stored_df = spark.read.parquet(f"{output_dir}/{subdir}")
        assert_same_rows(stored_df.select(*expected.column_names), expected)


def test_best_year_changes_when_its_total_decreases(spark, data_dir, output_dir):
    def append_and_run(*year_values):
        add_rows(
            data_dir,
            series_rows=[(None, y, "Q01", v, None, "file") for y, v in year_values],
        )
        return collect_rows(series.stream_best_year(spark, data_dir, output_dir))

    assert append_and_run(("2013", "5"), ("2014", "3")) == [(None, "2013", 5.0)]
    with stop_before_writing("best_year"):
        append_and_run(("2013", "-4"))
    assert append_and_run() == [(None, "2014", 3.0)]


def test_late_request_merges_two_sessions(spark, data_dir, output_dir):
    def append_and_run(*minutes):
        add_rows(
            data_dir,
            score_requests=[(m, "api", at_minute(m), ["a", None]) for m in minutes],
        )
        return sorted_rows(
            scoring.stream_endpoint_activity(spark, data_dir, output_dir)
        )

    assert append_and_run(0, 60) == [
        ("api", at_minute(0), at_minute(0), 1, 2),
        ("api", at_minute(60), at_minute(60), 1, 2),
    ]
    assert append_and_run(30, 60) == [("api", at_minute(0), at_minute(60), 3, 6)]


def test_only_newer_file_version_replaces_existing_rows(spark, data_dir, output_dir):
    def append_and_run(minute, content):
        add_rows(
            data_dir,
            file_responses=[(minute, "d/a.data.1", at_minute(minute), 200, content)],
        )
        loaded_df = ingestion.stream_load_series_files(spark, data_dir, output_dir)
        return sorted(row.value for row in loaded_df.collect())

    assert append_and_run(5, b"value\n1\n2\tmade-up damage\n") == [1, 2]
    stored_df = Workspace(spark, output_dir).snapshot("file_rows").read()
    assert collect_rows(stored_df.select("raw_line").dropna()) == [
        ("2\tmade-up damage",)
    ]
    assert append_and_run(4, b"value\n3\n") == [1, 2]
    with stop_before_writing("editions"):
        append_and_run(6, b"value\n")
    assert append_and_run(3, b"value\n4\n") == []
    assert not spark.streams.active


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, data_dir, output_dir
):
    add_rows(data_dir, api_responses=[(1, "url", at_minute(0), 200, "{}")])
    ingestion.stream_population_upsert(spark, data_dir, output_dir)
    offsets = Path(output_dir, "checkpoints/yearly_population/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offsets
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_duplicates_are_dropped_before_shuffle(spark, data_dir, output_dir):
    add_rows(
        data_dir,
        score_requests=[(1, "api", at_minute(0), None)] * 5000
        + [(2, "api", at_minute(0), [])],
    )
    requests_df = drop_redelivered(
        stream_table(spark, data_dir, "score_requests"), "request_id"
    )
    writer = requests_df.writeStream.format("noop").option(
        "checkpointLocation", output_dir
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert state.numRowsTotal == 2
    assert state.customMetrics["numDroppedDuplicateRows"] < 5


def test_job_with_trigger_interval_processes_new_input_until_stopped(
    spark, data_dir, output_dir
):
    def add_response(year):
        body = f'{{"data": [{{"Year": {year}, "Population": 1}}]}}'
        add_rows(data_dir, api_responses=[(year, "url", at_minute(0), 200, body)])

    add_response(2013)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingestion.stream_population_upsert,
            spark,
            data_dir,
            output_dir,
            interval="1 second",
        )
        try:
            while len(spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            add_response(2014)
            for query in spark.streams.active:
                query.processAllAvailable()
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.year for row in future.result().collect()) == [2013, 2014]
