"""Tests for loading landed time-series files. The malformed contents are synthetic."""

import random
import re

import pytest

from statmill import settings
from statmill.functions.lines import line_ranges
from statmill.plans import files, workflow
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    apply,
    at_minute,
    count_scans,
    collect_rows,
    session_settings,
    sorted_rows,
)


def add_landed_files(data_dir, **contents):
    rows = [
        ("d/", f"{name}.data.1", at_minute(0), content)
        for name, content in contents.items()
    ]
    return add_rows(data_dir, landed_files=rows)


def test_extra_columns_and_raw_lines_are_stored(spark, data_dir, output_dir):
    content = b"unit\tvalue\tseries_id\tvalue\n kg \t1\tA\t2\n\n g\t3 \n"
    files.load_series_files(spark, add_landed_files(data_dir, a=content), output_dir)
    stored_df = Workspace(spark, output_dir).snapshot("loaded_series").read()
    lines_df = stored_df.select(
        "row_no", "series_id", "value", "raw_line", "other_columns"
    )
    assert sorted_rows(lines_df) == [
        (
            1,
            "A",
            1.0,
            None,
            [{"name": "unit", "text": "kg"}, {"name": "value", "text": "2"}],
        ),
        (
            2,
            None,
            3.0,
            " g\t3 ",
            [{"name": "unit", "text": "g"}, {"name": "value", "text": None}],
        ),
    ]


def test_invalid_utf8_is_replaced_and_quotes_are_literal(spark, data_dir):
    content = b'series_id\tvalue\r\nA\xff\t1\r"B\t2\n\xc2\xa0\t\nC\xc3'
    loaded_df = files.load_series_files(spark, add_landed_files(data_dir, a=content))
    assert sorted_rows(
        loaded_df.select("row_no", "series_id", "value", "is_corrupt")
    ) == [
        (1, "A�", 1.0, False),
        (2, '"B', 2.0, False),
        (3, "C�", None, True),
    ]


def test_files_without_rows_or_value_column_are_logged_once_each(
    spark, data_dir, caplog, either_route
):
    add_landed_files(
        data_dir,
        empty=b"",
        blank=b"\n" * 400,
        header=b"value\n",
        valueless=b"series_id\n" + b"A\n" * 200,
        good=b"value\n1\n",
    )
    assert files.load_series_files(spark, data_dir).count() == 201
    assert "Data files without rows: 3" in caplog.text
    assert "Data files without a value column: 3" in caplog.text


def test_large_file_is_parsed_by_multiple_tasks(spark, data_dir, spread_out):
    content = "value\r\n" + "".join(f"{number}\r\n \n" for number in range(1, 201))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        loaded_df = files.load_series_files(
            spark, add_landed_files(data_dir, a=content.encode())
        )
    assert sorted(collect_rows(loaded_df.select("row_no", "value"))) == [
        (n, n) for n in range(1, 201)
    ]
    assert loaded_df.select("_metadata.file_name").distinct().count() > 1


@pytest.mark.parametrize(
    "job",
    [
        files.load_series_files,
        files.check_series_files,
        files.corrupt_records,
        workflow.analytics_reports,
    ],
)
def test_contents_are_scanned_once(spark, sample_dir, job):
    assert count_scans(spark, lambda: job(spark, sample_dir), "landed_files") == 1


def ragged_files(n_files):
    rng = random.Random(0)
    fragments = [
        b"\n",
        b"\r\n",
        b"\r",
        b"\n \n",
        b"\t",
        b"\t",
        b"value",
        b"1",
        b"x" * 40,
    ]
    fragments += ["é😀\u00a0".encode(), b"\xf0\x9f", b"\xff"]
    return [
        b"".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(n_files)
    ]


@pytest.mark.parametrize("n_bytes", [1, 7, 50])
def test_line_ranges_cover_file_and_exceed_target_size_by_at_most_one_line(
    spark, n_bytes
):
    contents = [b"", *ragged_files(100)]
    ranges_per_file = apply(
        spark, lambda content: line_ranges(content, n_bytes), contents, "binary"
    )
    for content, ranges in zip(contents, ranges_per_file):
        assert b"".join(ranges) == content
        assert all(chunk[:1] in (b"\r", b"\n") for chunk in ranges[1:])
        assert not any(re.search(b"[\r\n]", chunk[n_bytes:]) for chunk in ranges)


@pytest.mark.parametrize("job", [files.load_series_files, files.check_series_files])
def test_splitting_files_into_ranges_does_not_change_results(spark, data_dir, job):
    add_landed_files(
        data_dir, **{f"f{n}": content for n, content in enumerate(ragged_files(100))}
    )
    unsplit_rows = sorted_rows(job(spark, data_dir))
    with session_settings(spark, {settings.MAX_FILE_BYTES: "7"}):
        assert sorted_rows(job(spark, data_dir)) == unsplit_rows
        assert count_scans(spark, lambda: job(spark, data_dir), "landed_files") == 2


def test_header_is_detected_regardless_of_offset_or_length(spark, data_dir):
    add_landed_files(
        data_dir,
        late=b" \n" * 3000 + b"a\tb\n1",
        long=b"a" * 5000 + b"\tb\n1",
        bare=b"a\tb",
    )
    layouts_df = files.series_file_layouts(spark, data_dir).select("layout", "n_files")
    assert dict(collect_rows(layouts_df)) == {"a|b": 2, "a" * 5000 + "|b": 1}


def test_large_file_is_loaded_without_truncation(spark, data_dir):
    content = "value\n" + "".join(f"{number}\n" for number in range(1, 300_001))
    loaded_df = files.load_series_files(
        spark, add_landed_files(data_dir, a=content.encode())
    )
    assert loaded_df.filter("row_no = value").count() == loaded_df.count() == 300_000


def test_malformed_lines_are_quarantined(spark, data_dir, output_dir):
    files.corrupt_records(
        spark, add_landed_files(data_dir, a=b"a\tb\n1\t2\n1\t2\t\n"), output_dir
    )
    quarantine_df = Workspace(spark, output_dir).snapshot("quarantine").read()
    assert collect_rows(quarantine_df) == [("d/", "a.data.1", 2, 3, 2, "1\t2\t")]


def test_diff_file_editions_reports_added_changed_and_removed_rows(spark, data_dir):
    header = "series_id\tyear\tperiod\tvalue\n"
    old_content = (
        header + "A\t2020\tQ01\t1\nA\t2020\tQ02\t2\nA\t2020\tQ03\t3\nB\t2020\tQ01\t-\n"
    )
    new_content = "value\tperiod\tyear\tseries_id\n1.0\tQ01\t2020\t A\n2\tQ02\t2020\tA\n5\tQ02\t2020\tA\n"
    new_content += "4\tQ04\t2020\tA\n\tQ01\t2020\tB\n9\tQ01\t20\tC\n"
    add_landed_files(
        data_dir,
        a=old_content.encode(),
        failed=old_content.encode(),
        older=old_content.encode(),
    )
    response_specs = [("a", 1, 200), ("failed", 1, 500), ("older", 0, 200)]
    responses = [
        (
            response_id,
            f"d/{name}.data.1",
            at_minute(minute),
            status,
            new_content.encode(),
        )
        for response_id, (name, minute, status) in enumerate(response_specs)
    ]
    changes_df = files.diff_file_editions(
        spark, add_rows(data_dir, file_responses=responses)
    )
    assert sorted_rows(changes_df.drop("dir_url")) == [
        ("a.data.1", "A", "2020", "Q02", "changed", 2.0, 5.0),
        ("a.data.1", "A", "2020", "Q03", "removed", 3.0, None),
        ("a.data.1", "A", "2020", "Q04", "added", None, 4.0),
    ]
