"""Jobs that load and audit the landed time-series files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.notices import log_row_count
from statmill.operators import editions, series_files
from statmill.operators.mirroring import FILE_KEY, with_url
from statmill.plans.inputs import landed_files, build_recorded_transport
from statmill.plans.tasks import load_files
from statmill.sources.fetching import fetch
from statmill.storage.scratch import materialize, own_scratch
from statmill.storage.workspace import Workspace


def load_series_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all landed data files into one cleaned table, keeping and flagging malformed lines.

    The stored table also holds the raw text of malformed lines, and any extra columns as strings.
    """
    files_df = _read_data_files(spark, data_dir, output_dir)
    loaded_df = load_files(Workspace(spark, output_dir), files_df, "loaded_series")
    return loaded_df.select(
        *FILE_KEY, "row_no", *series_files.SERIES_COLUMNS, "is_corrupt"
    )


def check_series_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each data file for missing rows, a missing value column and unparseable lines.

    Findings are stored and logged; they never fail the job.
    """
    split_dfs = _split_files(spark, data_dir, output_dir)
    audit_dfs = (series_files.audit_files(split_df, FILE_KEY) for split_df in split_dfs)
    stored_df = (
        Workspace(spark, output_dir).snapshot("file_audit").replace_in_parts(audit_dfs)
    )
    warnings_df = stored_df.filter(F.col("warning").isNotNull()).select(
        *FILE_KEY, "warning"
    )
    log_row_count(warnings_df, "Data files with a warning")
    return stored_df


def corrupt_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that have more or fewer fields than their file's header."""
    columns = [*FILE_KEY, "row_no", "n_fields", "n_expected", "raw_line"]
    malformed_dfs = (
        series_files.parse_lines(split_df, FILE_KEY)
        .filter("is_corrupt")
        .select(*columns)
        for split_df in _split_files(spark, data_dir, output_dir)
    )
    return (
        Workspace(spark, output_dir)
        .snapshot("quarantine")
        .replace_in_parts(malformed_dfs)
    )


def diff_file_editions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the values that each data file's current edition adds, changes or withdraws."""
    old_df = _read_data_files(spark, data_dir, output_dir)
    responses_df = fetch(
        with_url(old_df.select(*FILE_KEY, "landed_at")),
        build_recorded_transport(spark, data_dir),
    )
    is_newer = F.col("ok") & (F.col("fetched_at") > F.col("landed_at"))
    with own_scratch(spark):
        new_df = materialize(
            responses_df.filter(is_newer).select(
                *FILE_KEY, "n_bytes", "sha256", "content"
            )
        )
        changes_df = editions.diff_editions(old_df, new_df)
        return (
            Workspace(spark, output_dir).snapshot("edition_changes").replace(changes_df)
        )


def series_file_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distinct header layouts in the data files and their missing required columns."""
    return series_files.summarize_header_layouts(
        _read_data_files(spark, data_dir, output_dir)
    )


def _read_data_files(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return series_files.filter_data_files(landed_files(spark, data_dir, output_dir))


def _split_files(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Iterator[DataFrame]:
    return series_files.split_in_passes(
        _read_data_files(spark, data_dir, output_dir), FILE_KEY
    )
