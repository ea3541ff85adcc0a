"""Tests that upserting revisions into a large archive bounds the rows in each task's memory."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statmill import settings
from statmill.definitions import sql_definitions
from statmill.operators.joins import as_shuffle_hash_build_side
from statmill.operators.revisions import deduplicate_archive
from statmill.plans.archive import upsert_revisions
from statmill.sources.tables import read_table, scan_partitions_sized_for
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    assert_same_rows,
    at_minute,
    make_df,
    get_executed_plan,
    collect_rows,
    run_sql,
    session_settings,
)

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(spark):
    limits = {
        settings.MAX_TASK_ROWS: str(TASK_ROWS),
        settings.MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


def make_observations(spark, series_ids):
    """Create a cleaned row for each entry in `series_ids`, using its index as the value."""
    rows = [
        (str(series_id), "2013", "Q01", float(index))
        for index, series_id in enumerate(series_ids)
    ]
    return make_df(
        spark, rows, "series_id string, year string, period string, value double"
    )


def test_upsert_bounds_rows_per_task(spark, data_dir, output_dir):
    rows = [(f"S{n}", "2013", "Q01", str(n), None, "file") for n in range(2000)]
    revisions = [
        (n, f"S{3 * n}", "2013", "Q01", "3", None, at_minute(0)) for n in range(1000)
    ]
    add_rows(data_dir, series_rows=rows, series_revisions=revisions)
    result_df = upsert_revisions(spark, data_dir, output_dir)
    assert_same_rows(
        result_df, run_sql(sql_definitions()["upsert_revisions"], data_dir)
    )
    for write_dir in ("0000000001-whole", "0000000002-part"):
        files = Path(output_dir, "observations", write_dir).glob("part-*")
        assert max(pq.read_metadata(file).num_rows for file in files) < 2 * TASK_ROWS


def test_deduplication_repartitions_before_aggregating(spark):
    plan = get_executed_plan(deduplicate_archive(make_observations(spark, range(2000))))
    assert re.findall("Aggregate|Exchange", plan) == [
        "Aggregate",
        "Aggregate",
        "Exchange",
    ]


def test_skewed_key_uses_map_side_aggregation(spark):
    deduplicated_df = deduplicate_archive(
        make_observations(spark, [999] * 999 + [*range(999, 2000)])
    )
    assert_same_rows(
        deduplicated_df, [(str(n), "2013", "Q01", float(n)) for n in range(999, 2000)]
    )
    assert "partial_max" in get_executed_plan(deduplicated_df).partition("Union")[2]


def test_upsert_is_idempotent_with_small_tasks(spark, hostile_dir, output_dir):
    expected = run_sql(sql_definitions()["upsert_revisions"], hostile_dir)
    with session_settings(
        spark, {settings.MAX_TASK_ROWS: "10", settings.MAX_GROUP_ROWS: "1"}
    ):
        for _ in range(2):
            assert_same_rows(upsert_revisions(spark, hostile_dir, output_dir), expected)


def test_scan_partitions_are_sized_by_row_count_only_within_context(spark, data_dir):
    n_files = 3 * spark.sparkContext.defaultParallelism
    for _ in range(n_files):
        add_rows(
            data_dir, series_rows=[("A", "2013", "Q01", "1", None, "file")] * TASK_ROWS
        )

    def get_max_partition_rows():
        df = read_table(spark, data_dir, "series_rows")
        return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())

    with scan_partitions_sized_for(read_table(spark, data_dir, "series_rows")):
        assert get_max_partition_rows() == TASK_ROWS
    assert get_max_partition_rows() > TASK_ROWS


@pytest.mark.parametrize("n_shuffled", ["2", "4", "8"])
def test_join_build_side_partitions_stay_bounded(spark, n_shuffled):
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_shuffled}):
        counts_df = spark.range(800).groupBy((F.col("id") % 400).alias("id")).count()
        joined_df = as_shuffle_hash_build_side(counts_df, ["id"], 400).join(
            spark.range(1000), "id", "left"
        )
        rows_per_task = Counter(
            collect_rows(joined_df.select("count", F.spark_partition_id()))
        )
    assert max(rows_per_task.values()) < 2 * TASK_ROWS


def test_large_upsert_is_applied_without_sorting_table(spark, output_dir):
    schema = "one string, other string, number int"
    keys = [
        (None, None),
        (None, "a"),
        ("a", None),
        ("", ""),
        *((str(n), "a") for n in range(300)),
    ]
    table = Workspace(spark, output_dir).keyed("table", schema, ["one", "other"])
    table.replace(make_df(spark, [(*key, n) for key in keys for n in (1, 2)], schema))
    updates = [(*key, n) for key in keys[::2] for n in (3, 3)]
    table.upsert(make_df(spark, updates, schema))
    assert_same_rows(
        table.read(), updates + [(*key, n) for key in keys[1::2] for n in (1, 2)]
    )
    assert "Sort" not in get_executed_plan(table.read())
