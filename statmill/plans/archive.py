"""Jobs that publish, export, check, sample and revise the time-series archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.operators import estimates, revisions, series_quality
from statmill.operators.cleaning import trim_values
from statmill.operators.ordering import with_global_row_number
from statmill.operators.reports import OBSERVATION_COLUMNS
from statmill.plans.inputs import (
    ROW_INDEX,
    read_archive,
    read_indexed_archive,
    read_releases,
)
from statmill.sources.tables import read_table, scan_partitions_sized_for
from statmill.storage.clean_series import DEFAULT_TABLE, CleanSeriesTable
from statmill.storage.observations import ObservationStore
from statmill.storage.scratch import own_scratch
from statmill.storage.workspace import DEFAULT_SCHEMA, Workspace

# Disable whitespace trimming, or Spark's CSV writer would strip tabs that cleaning leaves in a field.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_clean_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    table: str = DEFAULT_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Clean the archive once and publish it as a catalog table that reports can share.

    The table is clustered by series, so single-series reports benefit from data skipping.
    With `strict`, an unparseable value fails the job and leaves the published table unchanged.
    """
    workspace = Workspace(spark, output_dir)
    workspace.ensure_namespace(schema)
    return CleanSeriesTable(workspace, data_dir, table).publish(schema, strict)


def export_sorted_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned archive as TSV files, sorted by series and then by descending year.

    Reading the files in filename order preserves the sort order. Returns the rows with their
    `position` in the export.
    """
    archive_df = read_indexed_archive(spark, data_dir).select(
        *OBSERVATION_COLUMNS, ROW_INDEX
    )
    order_by = ["series_id", F.desc_nulls_last("year"), "period", "value", ROW_INDEX]
    numbered_df = with_global_row_number(archive_df, order_by).select(
        "position", *OBSERVATION_COLUMNS
    )
    snapshot = Workspace(spark, output_dir).snapshot("export")
    snapshot.export(numbered_df.drop("position"), "csv", **TSV_OPTIONS)
    return numbered_df


def check_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source file, the invalid rows that reports would drop or misinterpret."""
    return series_quality.audit_rows(
        trim_values(read_table(spark, data_dir, "series_rows"))
    )


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations that inflate yearly totals, and whether their values conflict."""
    return series_quality.duplicate_observations(read_archive(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each year's values."""
    return estimates.estimate_value_quantiles(read_archive(spark, data_dir))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series per year and across all years."""
    return estimates.estimate_distinct_series(read_archive(spark, data_dir))


def sample_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all rows for a deterministic sample of series, and return row counts per series."""
    trimmed_df = trim_values(read_table(spark, data_dir, "series_rows"))
    sample_df = estimates.sample_series(trimmed_df, fraction, seed)
    stored_df = Workspace(spark, output_dir).snapshot("sample").replace(sample_df)
    return stored_df.groupBy("series_id").agg(F.count("*").alias("n_rows"))


def upsert_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert later releases into the archive so that each observation has its current value.

    Rows with a null series, year or period are quarantined in `rejected_rows`.
    """
    workspace = Workspace(spark, output_dir)
    archive_df = read_archive(spark, data_dir)
    releases_df = read_releases(spark, data_dir)
    union_df = archive_df.unionByName(releases_df, allowMissingColumns=True)
    workspace.snapshot("rejected_rows").replace(
        union_df.filter(~revisions.has_observation_key())
    )
    store = ObservationStore(workspace)
    with scan_partitions_sized_for(union_df):
        store.adopt(archive_df)
        store.apply(releases_df)
    return store.read()


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of revised values to support point-in-time queries."""
    with own_scratch(spark):
        history_df = revisions.build_value_history(read_releases(spark, data_dir))
        return (
            Workspace(spark, output_dir)
            .snapshot("revision_history")
            .replace(history_df)
        )


def best_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series whose best year changes once the later releases are applied."""
    archive_df = read_archive(spark, data_dir)
    releases_df = read_releases(spark, data_dir)
    return revisions.best_year_changes(archive_df, releases_df)
