"""Tests for mirror sync, refresh and fetch using local files and fake servers."""

from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from tempfile import mkstemp
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.request import urlopen

import pytest

from statmill.errors import FetchError
from statmill.operators.listings import get_current_listings
from statmill.plans import mirror as jobs
from statmill.sources.fetching import fetch
from statmill.sources.transports import HttpTransport
from statmill.storage.bodies import BodyStore
from statmill.storage.mirror import Mirror
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    at_minute,
    count_scans,
    make_df,
    collect_rows,
    sorted_rows,
    stop_before_writing,
    stored_bodies,
)


class FakeSourceDirectory:
    """A source directory served over file: URLs that records each download attempt."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.files = folder / "files"
        self._notes = folder / "downloads"
        self.files.mkdir()
        self._notes.mkdir()
        download_log_dir = str(self._notes)

        def open_url(request, timeout):
            mkstemp(
                prefix=request.full_url.rpartition("/")[2] + "=", dir=download_log_dir
            )
            return urlopen(request, timeout=timeout)

        self.transport = HttpTransport(partitions=2, attempts=1, open_url=open_url)

    def offer(self, *names, status=200, absent=()):
        for name in set(names) - set(absent):
            (self.files / name).write_text(f"content of {name}")
        html = "".join(f'<a href="{name}">' for name in names)
        page = (1, self.files.as_uri() + "/", at_minute(0), status, html)
        return get_current_listings(make_df(self.spark, [page], "index_pages"))

    def downloads(self):
        return sorted(marker.name.partition("=")[0] for marker in self._notes.iterdir())


@pytest.fixture
def source(spark, tmp_path):
    return FakeSourceDirectory(spark, tmp_path)


@pytest.fixture
def mirror(spark, output_dir):
    return Mirror(Workspace(spark, output_dir))


def actions_by_name(result_df):
    return dict(collect_rows(result_df.select("name", "action")))


def contents_by_name(mirror):
    return {file.name: file.content.decode() for file in mirror.files().collect()}


def test_sync_downloads_only_new_files_and_deletes_stale_files(source, mirror):
    first_df = mirror.sync(source.offer("a.1", "b.1"), source.transport)
    assert actions_by_name(first_df) == {"a.1": "added", "b.1": "added"}
    second_df = mirror.sync(source.offer("a.1", "b.1"), source.transport)
    assert actions_by_name(second_df) == {"a.1": "kept", "b.1": "kept"}
    third_df = mirror.sync(source.offer("b.1", "c.1"), source.transport)
    assert actions_by_name(third_df) == {
        "a.1": "deleted",
        "b.1": "kept",
        "c.1": "added",
    }
    assert contents_by_name(mirror) == {
        "b.1": "content of b.1",
        "c.1": "content of c.1",
    }
    assert source.downloads() == ["a.1", "b.1", "c.1"]


def test_failed_download_is_logged_and_retried_on_next_sync(source, mirror, caplog):
    first_df = mirror.sync(source.offer("a.1", "b.1", absent=["b.1"]), source.transport)
    assert actions_by_name(first_df) == {"a.1": "added", "b.1": "failed"}
    assert "Failed downloads: 1" in caplog.text
    second_df = mirror.sync(source.offer("a.1", "b.1"), source.transport)
    assert actions_by_name(second_df) == {"a.1": "kept", "b.1": "added"}


def test_failed_or_empty_index_deletes_no_files(source, mirror, caplog):
    mirror.sync(source.offer("a.1"), source.transport)
    for listings in (source.offer(), source.offer("b.1", status=503)):
        caplog.clear()
        assert actions_by_name(mirror.sync(listings, source.transport)) == {
            "a.1": "skipped"
        }
        assert "Directories skipped" in caplog.text
    assert list(contents_by_name(mirror)) == ["a.1"]


def test_allow_empty_syncs_empty_index_but_skips_failed_index(spark, data_dir):
    add_rows(
        data_dir,
        index_pages=[
            (1, "empty/", at_minute(0), 200, "<html>"),
            (2, "failed/", at_minute(0), 503, "<html>"),
        ],
        landed_files=[
            ("empty/", "a.1", at_minute(0), b""),
            ("failed/", "b.1", at_minute(0), b""),
        ],
        file_responses=[],
    )
    result_df = jobs.sync_mirror(spark, data_dir, allow_empty=True)
    assert actions_by_name(result_df) == {"a.1": "deleted", "b.1": "skipped"}


def test_interrupted_sync_resumes_without_data_loss_or_duplicate_downloads(
    spark, output_dir, source
):
    mirror = Mirror(Workspace(spark, output_dir))
    mirror.sync(source.offer("old.1"), source.transport)
    names = ["a.1", "b.1", "c.1"]
    with stop_before_writing("landing/series"):
        mirror.sync(source.offer(*names), source.transport)
    assert list(contents_by_name(mirror)) == ["old.1"]
    mirror.sync(source.offer(*names), source.transport)
    assert sorted(contents_by_name(mirror)) == names
    assert source.downloads() == [*names, "old.1"]


def test_sync_interrupted_mid_fetch_redownloads_only_in_flight_batch(
    source, mirror, output_dir
):
    names = [f"{n:02}.1" for n in range(40)]
    recording_open_url = source.transport.open_url

    def failing_open_url(request, timeout):
        if request.full_url.endswith("/30.1"):
            raise SystemError("The executor is lost")
        return recording_open_url(request, timeout)

    serial_transport = replace(source.transport, partitions=1, threads=1, unit_urls=4)
    with pytest.raises(Exception, match="executor is lost"):
        mirror.sync(
            source.offer(*names), replace(serial_transport, open_url=failing_open_url)
        )
    assert sorted(contents_by_name(mirror)) == names[:28]
    actions = actions_by_name(mirror.sync(source.offer(*names), serial_transport))
    assert actions == {name: "kept" if name < "28" else "added" for name in names}
    assert source.downloads() == sorted([*names, "28.1", "29.1", "31.1"])
    assert stored_bodies(output_dir) == [f"content of {name}" for name in names]


def test_sync_scans_recorded_responses_once(spark, sample_dir):
    assert (
        count_scans(
            spark, lambda: jobs.sync_mirror(spark, sample_dir), "file_responses"
        )
        == 1
    )


def test_compaction_makes_deleted_content_expirable(source, mirror, output_dir):
    mirror.sync(source.offer("kept.1", "stale.1"), source.transport)
    mirror.sync(source.offer("kept.1"), source.transport)
    with stop_before_writing("landing/series"):
        mirror.compact()
    assert list(contents_by_name(mirror)) == ["kept.1"]
    expirable_paths = mirror.compact()
    packs = Path(output_dir, "landing/series/packs").glob("*/[!.]*.parquet")
    live_packs = {
        pack for pack in packs if not {str(pack), str(pack.parent)} & {*expirable_paths}
    }
    assert stored_bodies(*live_packs) == ["content of kept.1"]
    assert set(mirror.files().inputFiles()) == {pack.as_uri() for pack in live_packs}
    assert mirror.compact() == expirable_paths
    assert actions_by_name(mirror.sync(source.offer("kept.1"), source.transport)) == {
        "kept.1": "kept"
    }


def test_only_refresh_detects_changed_content(source, mirror):
    listings = source.offer("changed.1", "same.1", "gone.1")
    mirror.sync(listings, source.transport)
    (source.files / "changed.1").write_text("new")
    (source.files / "gone.1").unlink()
    mirror.sync(listings, source.transport)
    with stop_before_writing("landing/series"):
        mirror.refresh(source.transport)
    assert contents_by_name(mirror)["changed.1"] == "content of changed.1"

    expected = {"changed.1": "updated", "same.1": "unchanged", "gone.1": "unverified"}
    assert actions_by_name(mirror.refresh(source.transport)) == expected
    assert contents_by_name(mirror)["changed.1"] == "new"
    assert contents_by_name(mirror)["gone.1"] == "content of gone.1"
    assert "updated" not in actions_by_name(mirror.refresh(source.transport)).values()


def test_sync_of_recorded_sources_is_idempotent(spark, hostile_dir, output_dir):
    first_df = jobs.sync_mirror(spark, hostile_dir, output_dir)
    second_df = jobs.sync_mirror(spark, hostile_dir, output_dir)
    assert {"added", "deleted"} <= {row.action for row in first_df.collect()}
    assert {row.action for row in second_df.collect()} == {"kept", "skipped", "failed"}
    assert sorted_rows(second_df.drop("action").dropna()) == sorted_rows(
        first_df.drop("action").dropna()
    )


def test_dry_run_writes_only_new_and_stale_file_lists(spark, hostile_dir, output_dir):
    jobs.plan_mirror_sync(spark, hostile_dir, output_dir)
    assert {folder.name for folder in Path(output_dir).iterdir()} == {
        "new_files",
        "stale_files",
    }
    for name, job in (("new_files", jobs.new_files), ("stale_files", jobs.stale_files)):
        stored_df = Workspace(spark, output_dir).snapshot(name).read()
        assert sorted_rows(stored_df) == sorted_rows(job(spark, hostile_dir))


def test_fetch_sends_user_agent_and_retries_transient_failures(spark):
    calls = []

    def open_url(request, timeout):
        path = request.full_url.rpartition("/")[2]
        calls.append(path)
        if path == "slow":
            raise TimeoutError(f"after {timeout} seconds")
        if path == "missing" or (path == "busy" and calls.count(path) < 3):
            raise HTTPError(
                request.full_url, 404 if path == "missing" else 503, "", {}, None
            )
        body = f"{path} for {request.get_header('User-agent')}".encode()
        return nullcontext(SimpleNamespace(status=200, read=lambda: body))

    paths = ["a b", "busy", "missing", "slow"]
    urls_df = make_df(
        spark, [(f"https://example.org/{path}",) for path in paths], "url string"
    )
    transport = HttpTransport(timeout_seconds=5, pause_seconds=0, open_url=open_url)
    responses_df = fetch(urls_df, transport, "tester/1").orderBy("url")
    assert collect_rows(responses_df.select("ok", "status", "content", "error")) == [
        (True, 200, b"a%20b for tester/1", None),
        (True, 200, b"busy for tester/1", None),
        (False, 404, None, "HTTP status 404"),
        (False, None, None, "TimeoutError: after 5 seconds"),
    ]


def test_fetch_urls_stores_bodies_and_optionally_raises_on_failure(
    spark, source, data_dir, output_dir
):
    source.offer("a.1")
    landed_rows = [
        (source.files.as_uri() + "/", name, at_minute(0), b"")
        for name in ("a.1", "b.1")
    ]
    add_rows(data_dir, landed_files=landed_rows)
    fetched_df = jobs.fetch_urls(
        spark, data_dir, output_dir, transport=source.transport
    )
    assert fetched_df.count() == 2 and fetched_df.filter("ok").count() == 1
    stored_df = BodyStore(
        Workspace(spark, output_dir), jobs.FETCHED_FOLDER, ["url"]
    ).read()
    assert collect_rows(stored_df.select("content")) == [(b"content of a.1",)]
    assert source.downloads() == ["a.1", "b.1"]
    with pytest.raises(FetchError, match="1 downloads failed"):
        jobs.fetch_urls(spark, data_dir, on_error="raise", transport=source.transport)
