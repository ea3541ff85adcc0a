"""Tests for the command-line interface."""

import pytest

from statmill.cli import build_parser, main
from statmill.jobs import JOBS
from tests.support import add_rows, collect_rows

ROWS = [
    ("A", "2013", "Q01", "1", None, "file"),
    ("B", "2013", "Q01", "2", None, "file"),
]


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(capsys, name):
    with pytest.raises(SystemExit) as exit_info:
        build_parser().parse_args([name, "--help"])
    assert exit_info.value.code == 0
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_job_parameters_map_to_cli_options():
    command = (
        "run_live_workflow data --directory-urls a/ b/ --population-url p --conf k=v=w"
    )
    options = vars(build_parser().parse_args(command.split()))
    assert options["directory_urls"] == ["a/", "b/"]
    assert options["conf"] == [("k", "v=w")]
    assert "schema" not in options


@pytest.mark.parametrize(
    "option, rate", [("", None), ("--live", 10), ("--live 0.5", 0.5)]
)
def test_network_downloads_require_live_flag(option, rate):
    options = vars(
        build_parser().parse_args(f"refresh_changed_files data {option}".split())
    )
    assert getattr(options.get("transport"), "requests_per_second", None) == rate


def test_result_is_printed_or_saved(spark, data_dir, output_dir, capsys):
    add_rows(data_dir, series_rows=ROWS)
    assert main(["best_year", data_dir]) == 0
    assert "|B        |2013|2.0" in capsys.readouterr().out
    assert main(["top_observations", data_dir, "--k", "1", "--save", output_dir]) == 0
    assert collect_rows(spark.read.parquet(output_dir)) == [
        (1, "B", "2013", "Q01", 2.0)
    ]


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, data_dir, caplog
):
    assert main(["best_year", data_dir]) == 1
    assert "Cannot load the table series_rows" in caplog.text
