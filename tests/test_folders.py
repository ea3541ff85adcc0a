"""Tests for paginated folder listing and parallel file reads."""

import hashlib
import os
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from statmill.sources import folders
from statmill.sources.folders import add_file_metadata, list_folders, scan_folders
from tests.support import at_minute, collect_rows, session_settings

FILE_NAMES = [f"{number}.txt" for number in range(21)] + ["_x", ".y", "é %20+.gz"]


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "my files"
    (path / "subfolder").mkdir(parents=True)
    for name in FILE_NAMES:
        (path / name).write_text(name)
        os.utime(path / name, (0, 1_704_067_200))
    return path


def test_listing_batches_are_yielded_lazily(folder):
    location = {"dir_url": f"{folder}/", "uri": folder.as_uri()}
    with os.scandir(folder) as entries, patch.object(
        os, "scandir", return_value=entries
    ):
        batches = folders._iter_listing_batches(
            [location], lambda _: folders._list_local_files(location["uri"]), 5
        )
        assert next(batches).num_rows == 5
        assert (
            len([entry for entry in entries if entry.is_file()]) == len(FILE_NAMES) - 5
        )


def test_paginated_listing_returns_all_files_across_multiple_partitions(spark, folder):
    listing_df = list_folders(
        spark, [folder, f"{folder}/", folder / "missing"], page_names=5
    )
    files_df = add_file_metadata(listing_df, F.col("uri"), F.col("name"))
    rows = collect_rows(files_df.select("name", "sha256", F.spark_partition_id()))
    expected = [
        (name, hashlib.sha256(name.encode()).hexdigest()) for name in sorted(FILE_NAMES)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({row[2] for row in rows}) > 1


def test_listing_is_paginated_for_session_configured_filesystem(spark, folder):
    with session_settings(
        spark, {"fs.viewfs.mounttable.paged.link./top": folder.parent.as_uri()}
    ):
        remote_dirs = ["viewfs://paged/top/my files", "viewfs://paged/top/missing"]
        listing_df = list_folders(spark, remote_dirs, page_names=10)
    assert sorted(
        name for (name,) in collect_rows(listing_df.select("name"))
    ) == sorted(FILE_NAMES)
    assert len(listing_df.inputFiles()) == 3


def test_scan_folders_returns_landed_files(spark, folder):
    expected = [
        (f"{folder}/", name, at_minute(0), name.encode()) for name in sorted(FILE_NAMES)
    ]
    assert sorted(collect_rows(scan_folders(spark, [folder]))) == expected
