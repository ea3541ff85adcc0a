"""Jobs that read plain files instead of the input tables.

A path may be a file, a directory or a glob pattern. Delimited files read together must have the
same header, which is validated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.errors import LoadError
from statmill.notices import log, log_row_count
from statmill.operators import cleaning
from statmill.operators.population import cast_records
from statmill.operators.series_files import REQUIRED_COLUMNS
from statmill.plans import tasks
from statmill.sources.files import scan_delimited, scan_json_records
from statmill.storage.scratch import own_scratch
from statmill.storage.workspace import DEFAULT_SCHEMA, Workspace


def load_delimited(
    spark: SparkSession, path: str, sep: str = "\t", strict: bool = False
) -> DataFrame:
    """Load delimited files, trim column names and values, and cast `value` to a number.

    Malformed lines are logged and retained, with their text in `_corrupt_record`. An empty load
    or a missing `value` column is also logged. With `strict`, unparseable values raise an error.
    """
    rows = cleaning.strip_column_names(scan_delimited(spark, path, sep))
    if rows.isEmpty():
        log.warning("No rows were loaded from %s", path)
    log_row_count(
        cleaning.corrupt_rows(rows).select(cleaning.CORRUPT_RECORD), "Malformed lines"
    )
    if "value" not in rows.columns:
        log.warning("There is no value column among %s", rows.columns)
        return cleaning.trim_values(rows)
    return cleaning.clean_series(rows, strict)


def check_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Count delimited files' rows, malformed lines and unparseable values; list missing columns."""
    rows = cleaning.strip_column_names(scan_delimited(spark, path, sep))
    return cleaning.check_load(rows, REQUIRED_COLUMNS)


def load_json_records(
    spark: SparkSession, path: str, multi_line: bool = False, fields: str | None = None
) -> DataFrame:
    """Flatten JSON envelopes into records, inferring the schema by default.

    `Year` and `Population` are cast to integers. Pretty-printed files require `multi_line`.
    Malformed documents and invalid elements are logged without affecting other records. Pass
    `fields` for an explicit schema, such as "Year int, Population bigint, Nation string".
    """
    return cast_records(scan_json_records(spark, path, multi_line, fields))


def report_from_files(
    spark: SparkSession,
    series_path: str,
    population_path: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Publish the three reports from tab-separated series files and a JSON population file.

    Returns the union of the reports, like `analytics_reports`.
    """
    workspace = Workspace(spark, output_dir)
    with own_scratch(spark):
        population_records = load_json_records(spark, population_path).select(
            F.col("Year").alias("year"), F.col("Population").alias("population")
        )
        series_rows = load_delimited(spark, series_path)
        missing_columns = [
            name for name in REQUIRED_COLUMNS if name not in series_rows.columns
        ]
        if missing_columns:
            raise LoadError(
                f"Cannot report on {series_path}: it lacks the columns {missing_columns}"
            )
        workspace.ensure_namespace(schema)
        return tasks.publish_reports(
            workspace, series_rows, population_records, schema
        ).stacked()
