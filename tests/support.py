"""Helpers for building small input tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from statmill import settings
from statmill.sources.tables import SCHEMAS, table_path

FORCE_DISTRIBUTED_CONF = {
    settings.MAX_BROADCAST_BYTES: "0",
    settings.MAX_FILE_BYTES: "300",
    settings.MAX_GROUP_ROWS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_PARTIAL_WRITE_CONTENT = b"half written"
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after 2024-01-01 00:00."""
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(list(rows), schema), schema)


def add_rows(data_dir, **tables) -> str:
    """Append the given tuples to each named input table as one Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        table = arrow_table(list(rows), SCHEMAS[name])
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(table, temp_path)
        temp_path.rename(table_dir / temp_path.name[1:])
    return str(data_dir)


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result) -> list[tuple]:
    return sorted(collect_rows(result), key=_sort_key)


def file_states(directory) -> dict[Path, tuple[int, int]]:
    """Map each file under a directory to its inode and mtime, for detecting rewrites."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


def stored_bodies(*paths) -> list[str]:
    """Return all non-empty `content` values, live or not, in Parquet files at or under `paths`."""
    file_groups = (
        p.rglob("[!.]*.parquet") if p.is_dir() else [p] for p in map(Path, paths)
    )
    files = [
        file
        for group in file_groups
        for file in group
        if file.read_bytes() != _PARTIAL_WRITE_CONTENT
    ]
    tables = [
        table for table in map(pq.read_table, files) if "content" in table.column_names
    ]
    return sorted(
        body.decode()
        for table in tables
        for body in table["content"].to_pylist()
        if body
    )


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, "documents"):
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_rows(expected),
        key=_sort_key,
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _cells_match(left, right)
    ]
    assert not mismatches, f"found and wanted: {mismatches[:5]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def shuffle_row_counts(df) -> list[int]:
    """Run the query and return the number of rows written by each shuffle."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def count_scans(spark, job, table: str, column: str = "content") -> int:
    """Run `job()` and count the file scans that read `column` from the input table."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    baseline_id = executions.last().executionId() if executions.nonEmpty() else -1
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    n_scans = 0
    while (
        executions.hasNext()
        and (execution_id := executions.next().executionId()) > baseline_id
    ):
        nodes = status_store.planGraph(execution_id).allNodes().iterator()
        while nodes.hasNext():
            description = nodes.next().desc()
            is_scan = (
                description.startswith("FileScan")
                and f"/{table}.parquet" in description
            )
            n_scans += (
                is_scan and f"{column}:" in description.partition("ReadSchema")[2]
            )
    return n_scans


@contextmanager
def session_settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_writing(table: str):
    """Simulate a crash at the start of a write to `table` and assert that the block fails."""
    original_save = DataFrameWriter.save

    def save_or_fail(writer, path=None):
        if f"/{table}/" in (path or ""):
            Path(path).mkdir(parents=True, exist_ok=True)
            (Path(path) / "part-00000.parquet").write_bytes(_PARTIAL_WRITE_CONTENT)
            raise Stopped(path)
        original_save(writer, path)

    with patch.object(DataFrameWriter, "save", save_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in repr(exc_info.value) + str(exc_info.value)


def apply(spark, column_fn, values, dtype: str = "string") -> list:
    """Apply a column function to `values` and return the results as a list."""
    df = make_df(spark, [(value,) for value in values], f"cell {dtype}")
    return [result for (result,) in collect_rows(df.select(column_fn(df["cell"])))]


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{cell + 0.0:.7g}" if isinstance(cell, float) else repr(cell) for cell in row
    ]


def _cells_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_cells_match, one, other))
    return one == other and type(one) is type(other)
