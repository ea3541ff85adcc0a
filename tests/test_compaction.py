"""Tests that compaction rewrites only affected packs and that expirable files are safe to delete."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmill.operators.mirroring import with_checksums
from statmill.plans.mirror import compact_mirror
from statmill.storage.bodies import BodyStore
from statmill.storage.mirror import Mirror
from statmill.storage.workspace import Workspace
from tests.support import (
    file_states,
    make_df,
    get_executed_plan,
    collect_rows,
    sorted_rows,
    stop_before_writing,
    stored_bodies,
)


@pytest.fixture
def store(spark, output_dir):
    """Create a store with twelve bodies, '0' to '11', in four pack files of three rows each."""
    store = BodyStore(Workspace(spark, output_dir), "bodies", ["key"])
    key = F.col("id").cast("string")
    df = spark.range(0, 12, 1, 4).select(
        key.alias("key"), key.cast("binary").alias("content")
    )
    store.put(with_checksums(df))
    return store


def list_pack_files(output_dir):
    return set(map(str, Path(output_dir).glob("**/packs/*/[!.]*.parquet")))


def remove(store, *keys):
    store.remove(store.read().filter(F.col("key").isin(*map(str, keys))))


def read_keys(store):
    return sorted(int(key) for (key,) in collect_rows(store.read().select("key")))


def copy_without(output_dir, excluded_paths, dest_dir):
    def get_ignored_names(directory, names):
        return [name for name in names if f"{directory}/{name}" in excluded_paths]

    return str(shutil.copytree(output_dir, dest_dir, ignore=get_ignored_names))


def test_compaction_rewrites_only_affected_pack_and_is_noop_without_deletes(
    store, output_dir
):
    before = file_states(output_dir)
    store.compact()
    assert file_states(output_dir) == before and store.expirable_paths() == []

    old_packs = list_pack_files(output_dir)
    remove(store, 4)
    store.compact()
    (new_pack,), (obsolete_pack,) = list_pack_files(
        output_dir
    ) - old_packs, old_packs & {*store.expirable_paths()}
    assert (stored_bodies(obsolete_pack), stored_bodies(new_pack)) == (
        ["3", "4", "5"],
        ["3", "5"],
    )
    after = file_states(output_dir)
    assert before.items() <= after.items()
    store.compact()
    assert file_states(output_dir) == after


def test_pack_with_no_live_rows_becomes_expirable_without_rewrite(store, output_dir):
    old_packs = list_pack_files(output_dir)
    remove(store, 0, 1, 2)
    store.compact()
    assert list_pack_files(output_dir) == old_packs
    assert stored_bodies(*store.expirable_paths()) == ["0", "1", "2"]


def test_compaction_thresholds_skip_mostly_live_packs_and_merge_small_packs(
    store, output_dir
):
    remove(store, 0, 1, 4)
    store.compact(min_dead_share=0.5)
    assert stored_bodies(*store.expirable_paths()) == ["0", "1", "2"]
    assert read_keys(store) == [2, 3, *range(5, 12)]
    store.compact(min_pack_bytes=2**20)
    assert len(store.read().inputFiles()) == 1 and read_keys(store) == [
        2,
        3,
        *range(5, 12),
    ]
    after_merge = file_states(output_dir)
    store.compact(min_pack_bytes=2**20)
    assert file_states(output_dir) == after_merge


def test_crash_before_ledger_write_adds_no_duplicates_and_orphan_files_are_expirable(
    store,
):
    remove(store, 4)
    with stop_before_writing("ledger"):
        store.compact()
    assert read_keys(store) == [0, 1, 2, 3, *range(5, 12)]
    assert stored_bodies(*store.expirable_paths()) == ["3", "5"]


def test_shuffles_only_affected_packs_when_deletes_exceed_broadcast_limit(
    store, spread_out
):
    remove(store, 4)
    plan = get_executed_plan(store.read())
    scan_plan, _, join_plan = plan.partition("SortMergeJoin")
    assert "Broadcast" not in plan and "Exchange" not in scan_plan
    assert "(3 paths)" in scan_plan and "(3 paths)" not in join_plan


def test_key_lookup_reads_only_matching_packs(spark, store):
    remove(store, 4, 10)
    result_df = store.read_keys(
        make_df(spark, zip(["3", "4", "10", "unknown"]), "key string")
    )
    assert collect_rows(result_df.select("key", "content")) == [("3", b"3")]
    assert sum("/packs/" in file for file in result_df.inputFiles()) == 1


def test_random_operations_match_dict_model_with_and_without_expirable_paths(
    spark, store, output_dir, tmp_path
):
    rng, expected = random.Random(1), {str(n): str(n).encode() for n in range(12)}
    for step in range(4):
        deleted_keys = rng.sample(sorted(expected), 3)
        remove(store, *deleted_keys)
        reinserted = {
            key: f"{key} again in {step}".encode() for key in deleted_keys[1:]
        }
        store.put(
            with_checksums(
                make_df(spark, reinserted.items(), "key string, content binary")
            )
        )
        expected = {
            key: body for key, body in expected.items() if key not in deleted_keys
        } | reinserted
        if step % 2:
            store.compact(min_dead_share=0.5 if step == 1 else 0)
        assert sorted(collect_rows(store.read().select("key", "content"))) == sorted(
            expected.items()
        )
    copy_dir = copy_without(
        output_dir, store.expirable_paths(), tmp_path / "moved here"
    )
    store_copy = BodyStore(Workspace(spark, copy_dir), "bodies", ["key"])
    assert sorted(collect_rows(store_copy.read().select("key", "content"))) == sorted(
        expected.items()
    )
    assert stored_bodies(copy_dir) == sorted(
        body.decode() for body in expected.values()
    )
    assert store_copy.expirable_paths() == []


def test_rerun_with_failing_downloads_leaves_files_unchanged(
    spark, hostile_dir, output_dir, tmp_path
):
    first_run_df = compact_mirror(spark, hostile_dir, output_dir)
    assert first_run_df.filter("n_purged > 0").count()
    before = file_states(f"{output_dir}/landing")
    second_run_df = compact_mirror(spark, hostile_dir, output_dir)
    assert file_states(f"{output_dir}/landing") == before
    assert not second_run_df.filter("n_purged > 0").count()

    workspace = Workspace(spark, output_dir)
    expirable = [
        path for (path,) in collect_rows(workspace.snapshot("expirable_paths").read())
    ]
    workspace_copy = Workspace(
        spark, copy_without(output_dir, expirable, tmp_path / "copy")
    )
    assert expirable and sorted_rows(Mirror(workspace_copy).files()) == sorted_rows(
        Mirror(workspace).files()
    )
