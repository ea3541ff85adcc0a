"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from statmill.definitions import sql_definitions
from statmill.jobs import JOBS
from tests.support import assert_same_rows, run_sql

DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir), run_sql(DEFINITIONS[name], sample_dir)
    )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition_on_edge_case_tables(
    spark, hostile_dir, spread_out, name
):
    expected = run_sql(DEFINITIONS[name], hostile_dir)
    assert expected.num_rows
    assert_same_rows(JOBS[name](spark, hostile_dir), expected)
