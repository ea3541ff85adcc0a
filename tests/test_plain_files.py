"""Tests for loading and reporting on delimited and JSON files. Malformed lines are synthetic."""

import json

import pytest

from statmill.errors import LoadError
from statmill.operators.cleaning import corrupt_rows, trim_values
from statmill.operators.reports import best_year, compute_range_stats
from statmill.plans import plain_files
from statmill.plans.mirror import list_landed_files
from statmill.sources.files import scan_json, scan_json_records
from tests.support import make_df, collect_rows, sorted_rows

HEADER = "series_id   \tyear\tperiod\t     value\tnote"
LINES = [
    "A   \t2013\tQ01\t   1.5\t",
    "A   \t2013\tQ02\t   2.5\t",
    "A   \t2014\tQ01\t   3.0\t",
    "A   \t2014\tQ05\t   2.0\tR",
    "A   \t2020\tQ01\t   0.5\t",
    "B   \t2013\tQ01\t   2.0\t",
    "B   \t2014\tQ01\t   2.0\t",
    "C   \t2013\tQ01\t  -4.0\t",
    "C   \t2014\tQ01\t  -1.0\t",
    "C   \t2015\tQ01\t\t",
    "D   \t2013\tQ01\t\t",
]
MALFORMED_LINES = ["E\t2013", "E\t2014\tQ01\t1.0\tx\textra", "E\t2015\tQ01\t-\t"]
POPULATION_FIGURES = [(2012, 1), (2013, 100), (2014, 110.0), (2018, 120), (2019, 999)]
ENVELOPE = {
    "meta": {"n": 5},
    "data": [{"Year": y, "Population": p} for y, p in POPULATION_FIGURES],
}


@pytest.fixture
def write(tmp_path):
    def write_lines(*lines, name="input.txt"):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write_lines


def test_best_year_from_space_padded_file(spark, write):
    df = plain_files.load_delimited(spark, write(HEADER, *LINES))
    assert df.columns == [
        "series_id",
        "year",
        "period",
        "value",
        "note",
        "_corrupt_record",
    ]
    assert collect_rows(best_year(df)) == [
        ("A", "2014", 5.0),
        ("B", "2013", 2.0),
        ("C", "2014", -1.0),
        ("D", "2013", None),
    ]


def test_malformed_lines_are_retained_and_logged(spark, write, caplog):
    path = write(HEADER, *LINES, *MALFORMED_LINES)
    df = plain_files.load_delimited(spark, path)
    assert df.count() == 14
    assert sorted_rows(corrupt_rows(df).select("_corrupt_record")) == [
        (line,) for line in MALFORMED_LINES[:2]
    ]
    assert "Malformed lines: 2" in caplog.text
    assert collect_rows(plain_files.check_delimited(spark, path)) == [(14, 2, 1, "")]
    with pytest.raises(Exception, match="Unreadable value: '-'"):
        plain_files.load_delimited(spark, path, strict=True).collect()


@pytest.mark.parametrize("lines", [[], [HEADER]])
def test_file_without_rows_logs_warning(spark, write, caplog, lines):
    assert plain_files.load_delimited(spark, write(*lines)).count() == 0
    assert "No rows were loaded" in caplog.text


def test_missing_value_column_logs_warning(spark, write, caplog):
    path = write("series_id\ta.b", " A \t 1 ")
    assert collect_rows(plain_files.load_delimited(spark, path)) == [("A", "1", None)]
    assert "no value column" in caplog.text
    assert collect_rows(plain_files.check_delimited(spark, path)) == [
        (1, 0, 0, "year,period,value")
    ]


def test_duplicate_column_names_after_trimming_raise_load_error(spark, write):
    with pytest.raises(LoadError, match="collide"):
        plain_files.load_delimited(spark, write("value\tvalue ", "1\t2"))


def test_trimming_removes_only_spaces(spark):
    df = make_df(
        spark, [(" a ", "\ta  ", "  ", None)], "a string, b string, c string, d string"
    )
    assert collect_rows(trim_values(df)) == [("a", "\ta ", "", None)]


def test_population_statistics_with_inferred_schema(spark, write):
    records_df = plain_files.load_json_records(spark, write(json.dumps(ENVELOPE)))
    assert dict(records_df.dtypes) == {"Year": "int", "Population": "bigint"}

    def collect_stats(start_year, end_year):
        return collect_rows(
            compute_range_stats(records_df, "Year", "Population", start_year, end_year)
        )

    assert collect_stats(2013, 2018) == [(110.0, 10.0)]
    assert collect_stats(2013, 2013) == [(100.0, None)]
    assert collect_stats(1990, 1991) == [(None, None)]


def test_pretty_printed_json_requires_multi_line(spark, write):
    path = write(json.dumps(ENVELOPE, indent=2))
    assert plain_files.load_json_records(spark, path, multi_line=True).count() == 5
    with pytest.raises(LoadError):
        plain_files.load_json_records(spark, path)


def test_file_with_reordered_columns_raises_load_error(spark, write, tmp_path):
    write("series_id\tyear\tvalue", "A\t2013\t5", name="a.tsv")
    write("series_id\tvalue\tyear", "A\t5\t2013", name="b.tsv")
    with pytest.raises(LoadError, match="header"):
        plain_files.check_delimited(spark, str(tmp_path / "*.tsv"))


def test_malformed_json_is_counted_and_non_object_elements_become_null_rows(
    spark, write, caplog
):
    record = {"Year": 2013, "Population": 100}
    valid_json = json.dumps({"data": [record, 5, json.dumps(record)]})
    records_df = plain_files.load_json_records(
        spark, write(valid_json, valid_json[:-9], "", "<html>", "{}")
    )
    assert collect_rows(records_df.select("Year", "Population")) == [
        (2013, 100),
        (None, None),
        (None, None),
    ]
    assert (
        "Broken JSON documents: 2" in caplog.text
        and "without a data array: 1" in caplog.text
    )
    assert "elements that are not records: 1" in caplog.text


def test_inferred_schema_and_values_match_spark_json_reader(spark, write):
    records = [
        {"Nation ID": "N1", "n": 1, "x": 1, "mixed": 1, "OBJECT<a.`b": {"in": [1, 2]}},
        {
            "n": 2**40,
            "x": 2.5,
            "mixed": "two",
            "flag": True,
            "list": [],
            "huge": 10**25,
        },
        {"x": 1e-300, "mixed": {"a": [None]}, "none": None},
    ]
    actual_df = scan_json_records(spark, write(json.dumps({"data": records})))
    lines = (json.dumps(record, separators=",:") for record in records)
    expected_df = spark.read.json(write(*lines, name="records.json"))
    assert (
        actual_df.dtypes == expected_df.dtypes
        and actual_df.collect() == expected_df.collect()
    )


def test_explicit_schema_casts_declared_fields_and_drops_others(spark, write):
    body = (
        '{"data": [{"Year": "2013", "Population": 1, "Population": 110.7, "more": {}}, '
    )
    path = write(body + '{"Year": "n/a", "Population": [1]}, null]}')
    records_df = plain_files.load_json_records(
        spark, path, fields="Year int, Population bigint"
    )
    assert collect_rows(records_df) == [(2013, 110), (None, None), (None, None)]
    assert collect_rows(plain_files.load_json_records(spark, path))[0] == (
        110,
        2013,
        "{}",
    )
    assert (
        collect_rows(scan_json_records(spark, write('{"data": []}'), schema="Year int"))
        == []
    )


def test_json_scan_parses_materializes_and_infers_schema_in_one_job(spark, write):
    path = write(json.dumps(ENVELOPE), json.dumps(ENVELOPE) + " x")
    sc = spark.sparkContext
    sc.setJobGroup(path, "counted")
    try:
        records_df = scan_json_records(spark, path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(path)) == 1
    last_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert last_execution.physicalPlanDescription().count("parseJson") == 1
    assert spark.read.parquet(*records_df.inputFiles()).dtypes == [
        ("record", "variant")
    ]
    assert records_df.count() == len(POPULATION_FIGURES)


def test_scan_json_reads_empty_array_with_explicit_schema(spark, write):
    envelopes_df = scan_json(
        spark, write('{"data": []}'), "data array<struct<Year: int>>"
    )
    assert collect_rows(envelopes_df) == [([],)]


@pytest.mark.parametrize(
    "body", ["<html>", "{}", '{"data": 1}', '{"data": [{"Year": 2013}]}']
)
def test_json_without_population_records_raises_load_error(spark, write, body):
    with pytest.raises(LoadError):
        plain_files.load_json_records(spark, write(body))


@pytest.mark.parametrize(
    "load", [plain_files.load_delimited, plain_files.load_json_records]
)
def test_missing_file_raises_load_error(spark, tmp_path, load):
    with pytest.raises(LoadError, match="nowhere"):
        load(spark, str(tmp_path / "nowhere"))


def test_report_from_files_builds_all_three_reports(spark, write, output_dir):
    series_lines = [line.replace("A   ", "PRS30006032") for line in LINES[:5]]
    series_path = write(HEADER, *series_lines)
    population_path = write(json.dumps(ENVELOPE), name="people.json")
    assert collect_rows(
        plain_files.report_from_files(spark, series_path, population_path, output_dir)
    ) == [
        ("best_year", "PRS30006032", "2014", None, 5.0, None, None, None),
        ("joined", "PRS30006032", "2014", "Q01", 3.0, 110, None, None),
        ("joined", "PRS30006032", "2013", "Q01", 1.5, 100, None, None),
        ("stats", None, None, None, None, None, 110.0, 10.0),
    ]


def test_listing_includes_hidden_and_empty_files_and_ignores_missing_folders(
    spark, tmp_path
):
    contents = {
        "_index.txt": b"a",
        ".hidden": b"bc",
        "empty": b"",
        "x y.gz": b"not gzip",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "subfolder").mkdir()
    listing_df = list_landed_files(
        spark, "unused", folders=[str(tmp_path), str(tmp_path / "missing")]
    )
    expected_sizes = {name: len(content) for name, content in contents.items()}
    assert dict(collect_rows(listing_df.select("name", "n_bytes"))) == expected_sizes
