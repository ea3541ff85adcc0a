"""Tests for exporting the mirror and snapshots as plain files.

The malformed responses and unusual file names are synthetic.
"""

import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmill.definitions import prepend_shared_views
from statmill.errors import LoadError
from statmill.plans import population
from statmill.plans.mirror import export_mirror_files
from statmill.plans.plain_files import load_json_records
from statmill.storage.filesystem import Folder
from statmill.storage.mirror import Mirror
from statmill.storage.plain_files import EXPORT_FOLDER, MirrorExport, write_files
from statmill.storage.snapshots import POPULATION_FILE, SnapshotExport
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    at_minute,
    file_states,
    make_df,
    collect_rows,
    run_sql,
    sorted_rows,
    stop_before_writing,
)

HOME_URL = "https://api.example.org/population?nation=0"


def make_mirror(spark, contents):
    files = [
        (dir_url, name, at_minute(0), content)
        for (dir_url, name), content in contents.items()
    ]
    mirror = Mirror(Workspace(spark))
    mirror.adopt(make_df(spark, files, "landed_files"))
    return mirror


def read_exported_files(files_df, folder):
    return {
        (f.dir_url, f.name): Path(folder, f.path).read_bytes()
        for f in files_df.collect()
    }


def make_envelope(year):
    return json.dumps(
        {"data": [{"Year": year, "Population": 1, "Nation": "É"}]}, indent=1
    )


@pytest.mark.parametrize("tables", ["hostile_dir", "sample_dir"])
def test_export_matches_synced_mirror_and_is_idempotent(
    spark, request, output_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    folder = Path(output_dir, EXPORT_FOLDER)
    query = "SELECT dir_url, name, content FROM synced_files WHERE content IS NOT NULL"
    expected = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(prepend_shared_views(query), data_dir))
    }
    files_df = export_mirror_files(spark, data_dir, output_dir)
    assert read_exported_files(files_df, folder) == expected
    assert sorted(collect_rows(files_df.drop("path"))) == sorted(
        (*key, len(body), hashlib.sha256(body).hexdigest())
        for key, body in expected.items()
    )
    states_before = file_states(folder)
    assert len(states_before) == len(expected)
    assert len(list(folder.iterdir())) == len({dir_url for dir_url, _ in expected})
    assert sorted_rows(export_mirror_files(spark, data_dir, output_dir)) == sorted_rows(
        files_df
    )
    assert file_states(folder) == states_before


def test_export_preserves_safe_names_and_prevents_collisions_and_path_traversal(
    spark, output_dir
):
    safe_names = [
        "a.1",
        "A.1",
        "a.1 ",
        "_x.1",
        ".hidden",
        "é 日本.gz",
        "a%2Fb",
        "*[?]#",
        "x" * 255,
    ]
    colliding_name = "a_b~" + hashlib.sha256(b"a/b").hexdigest()[:32]
    unsafe_names = [
        "",
        ".",
        "..",
        "../../up",
        "a/b",
        "a\\b",
        "a\x00b",
        "a\nb",
        "é" * 128,
        colliding_name,
    ]
    directories = ["https://h/a/b/", "https://h/a_b/", "../..", ""]
    contents = {
        (d, name): f"{d} {name}".encode()
        for d in directories
        for name in safe_names + unsafe_names
    }
    export = MirrorExport(Workspace(spark, f"{output_dir}/with space"))
    export.update(make_mirror(spark, contents))
    assert read_exported_files(export.files(), export.folder.path) == contents
    paths = {file.name: file.path.split("/") for file in export.files().collect()}
    assert [paths[name][1] for name in safe_names] == safe_names
    assert len(list(Path(export.folder.path).glob("*/*"))) == len(contents)


def test_update_writes_only_changed_files_and_reports_expirable_paths(
    spark, output_dir, either_route
):
    export = MirrorExport(Workspace(spark, output_dir))
    contents = {
        ("d/", name): b"old" for name in ("kept", "gone", "changed", "lost", "edited")
    }
    export.update(make_mirror(spark, contents))
    (folder,) = Path(export.folder.path).iterdir()
    (folder / "lost").unlink()
    (folder / "edited").write_bytes(b"by hand")
    states_before = file_states(folder)

    del contents["d/", "gone"]
    contents |= {("d/", "changed"): b"new", ("d/", "added"): b""}
    export.update(make_mirror(spark, contents))
    assert read_exported_files(export.files(), export.folder.path) == contents
    written_names = {
        path.name for path, _ in file_states(folder).items() - states_before.items()
    }
    assert written_names == {"changed", "added", "lost", "edited"}
    assert collect_rows(export.expirable_paths()) == [(str(folder / "gone"), 3)]
    (folder / "gone").unlink()
    export.update(make_mirror(spark, contents))
    assert collect_rows(export.expirable_paths()) == []


def test_failed_write_leaves_no_partial_or_temp_files(spark, tmp_path):
    files_df = make_df(
        spark, [("a", b"whole"), ("../b", b"")], "path string, content binary"
    )
    with pytest.raises(Exception, match="not a path inside"):
        write_files(files_df.coalesce(1), Folder(spark, f"{tmp_path}/out"))
    assert list(file_states(tmp_path)) == [tmp_path / "out/a"]


def test_snapshot_file_count_scales_with_data_size_not_url_count(
    spark, data_dir, output_dir
):
    responses = [
        (n, f"url{n}", at_minute(0), 200, make_envelope(2000 + n % 150))
        for n in range(200)
    ]
    add_rows(data_dir, api_responses=responses)
    workspace = Workspace(spark, output_dir)
    for bucket_bytes, n_files in [(2**20, 1), (3000, 5)]:
        lines_df = population.export_population_snapshots(
            spark, data_dir, output_dir, bucket_bytes
        )
        snapshots_by_url = {
            row.url: json.loads(row.json_line) for row in lines_df.collect()
        }
        assert snapshots_by_url == {
            response[1]: json.loads(response[4]) for response in responses
        }
        assert lines_df.count() == 200
        root = Path(workspace.snapshot("population_export").location())
        files = {file.parent.name: file for file in root.glob("lines/*/*/part-*")}
        assert len(files) == len(list(root.glob("lines/*/*/part-*"))) == n_files
    for entry in SnapshotExport(workspace).index().collect():
        line = (
            files[f"bucket={entry.bucket}"].read_text().splitlines()[entry.line_no - 1]
        )
        assert json.loads(line) == snapshots_by_url[entry.url]

    # Corrupt all other buckets so the lookup succeeds only if it prunes them.
    target_bucket = (
        SnapshotExport(workspace).index().filter(F.col("url") == "url7").first().bucket
    )
    for file in list(root.glob("*/*/*/part-*")):
        if file.parent.name != f"bucket={target_bucket}":
            file.write_bytes(b"x" * file.stat().st_size)
    (extracted_file,) = population.extract_population_snapshot(
        spark, output_dir, "url7"
    ).collect()
    assert json.loads(Path(extracted_file.path).read_text()) == snapshots_by_url["url7"]
    with pytest.raises(LoadError, match="Nothing has been written"):
        population.extract_population_snapshot(spark, f"{output_dir}/other", "url7")


def test_export_interrupted_before_index_write_keeps_previous_export(
    spark, data_dir, output_dir
):
    export = SnapshotExport(Workspace(spark, output_dir))
    add_rows(data_dir, api_responses=[(1, HOME_URL, at_minute(0), 500, "{}")])
    assert (
        population.export_population_snapshots(spark, data_dir, output_dir).count() == 0
    )
    add_rows(data_dir, api_responses=[(2, HOME_URL, at_minute(1), 200, "{}")])
    with stop_before_writing("index"):
        population.export_population_snapshots(spark, data_dir, output_dir)
    assert collect_rows(export.read()) == []
    with pytest.raises(LoadError, match="No snapshot of"):
        export.extract(HOME_URL)


def test_population_file_has_stable_path_and_is_replaced_only_by_newer_data(
    spark, tmp_path, data_dir, output_dir, caplog
):
    def publish(input_dir, *responses):
        add_rows(input_dir, api_responses=responses)
        records_df = population.publish_population_file(
            spark, str(input_dir), output_dir
        )
        return collect_rows(records_df.select("year", "response_id"))

    file = Path(output_dir, POPULATION_FILE)
    with pytest.raises(LoadError, match="no snapshot"):
        publish(data_dir, (1, HOME_URL, at_minute(0), 200, "<html>"))
    add_rows(
        data_dir,
        population_file=[("population.json", at_minute(5), make_envelope(2001))],
    )
    assert publish(data_dir, (2, HOME_URL, at_minute(5), 200, make_envelope(2002))) == [
        (2001, None)
    ]
    newer_responses = [
        (3, HOME_URL, at_minute(6), 200, make_envelope(2003)),
        (4, HOME_URL + "1", at_minute(9), 200, make_envelope(2004)),
    ]
    assert publish(data_dir, *newer_responses) == [(2003, 3)]
    states_before = file_states(file.parent)
    assert list(states_before) == [file] and file.read_text().count("\n") == 1

    caplog.clear()
    next_run_responses = [
        (5, HOME_URL, at_minute(1), 200, make_envelope(2005)),
        (6, HOME_URL, at_minute(7), 200, '{"data": ['),
    ]
    assert publish(tmp_path / "later", *next_run_responses) == [(2003, 3)]
    assert "newest call" in caplog.text and file_states(file.parent) == states_before
    assert collect_rows(load_json_records(spark, str(file))) == [("É", 1, 2003)]
