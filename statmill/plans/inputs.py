"""Input readers shared across jobs.

Functions that accept `output_dir` prefer data written there by earlier jobs over the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.models.registry import ModelRegistry
from statmill.models.weights import MODEL_KEY
from statmill.notices import log
from statmill.operators.cleaning import clean_series
from statmill.operators.joins import lookup_join
from statmill.operators.mirroring import with_checksums
from statmill.operators.population import load_records
from statmill.sources.tables import has_table, read_table
from statmill.sources.transports import RecordedTransport
from statmill.storage.clean_series import DEFAULT_TABLE, CleanSeriesTable
from statmill.storage.mirror import Mirror
from statmill.storage.snapshots import SnapshotStore
from statmill.storage.workspace import DEFAULT_SCHEMA, Workspace

ROW_INDEX = "row_index"
ENDPOINTS_TABLE = "serving_endpoints"

# Population API URL suffix that selects the home nation.
HOME_URL_SUFFIX = "nation=0"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the time-series archive."""
    return clean_series(read_table(spark, data_dir, "series_rows"))


def read_indexed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the archive, adding each row's index within its Parquet file.

    Used as the final sort key, the index reduces skew by spreading duplicate rows across tasks.
    Unlike a random salt, it is deterministic across task retries.
    """
    return clean_series(_with_row_index(read_table(spark, data_dir, "series_rows")))


def read_series_rows(
    spark: SparkSession,
    data_dir: str,
    series_id: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Read one series like `read_indexed_archive`, using the published table where possible.

    The published table supports data skipping on Parquet min/max statistics. Raw IDs are padded,
    so archive scans can only skip row groups whose dictionary has no ID containing `series_id`.
    """
    published_rows = None
    raw_rows = read_table(spark, data_dir, "series_rows")
    output_workspace = output_dir and Workspace(spark, output_dir)
    if workspace := output_workspace or Workspace.behind(spark, schema, DEFAULT_TABLE):
        published_rows, raw_rows = CleanSeriesTable(workspace, data_dir).parts()
    rows = clean_series(
        _with_row_index(raw_rows.filter(F.col("series_id").contains(series_id)))
    )
    if published_rows is not None:
        rows = _with_row_index(published_rows).unionByName(rows)
    return rows.filter(F.col("series_id") == series_id)


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the series revisions from later releases."""
    return clean_series(read_table(spark, data_dir, "series_revisions"))


def landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read files with sizes and checksums from the mirror, falling back to the input table."""
    mirror = Mirror(Workspace(spark, output_dir)) if output_dir else None
    if mirror and mirror.exists():
        return mirror.files()
    return with_checksums(read_table(spark, data_dir, "landed_files"))


def read_home_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_suffix: str = HOME_URL_SUFFIX,
) -> DataFrame:
    """Read the home nation's latest saved snapshot, falling back to the input table."""
    if output_dir:
        snapshots = SnapshotStore(Workspace(spark, output_dir)).read()
        home_snapshot = snapshots.filter(F.col("url").endswith(url_suffix))
        if not home_snapshot.isEmpty() or not has_table(
            spark, data_dir, "population_file"
        ):
            return home_snapshot
        log.warning(
            "No snapshot of the home nation is saved yet, so population_file is used"
        )
    return read_table(spark, data_dir, "population_file")


def read_home_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the `year` and `population` records from the home nation's snapshot."""
    return load_records(read_home_snapshot(spark, data_dir, output_dir))


def model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read model versions from the input table, plus any registered in the workspace."""
    if not output_dir:
        return read_table(spark, data_dir, "model_versions")
    return open_registry(Workspace(spark, output_dir), data_dir).versions()


def open_registry(workspace: Workspace, data_dir: str) -> ModelRegistry:
    """Open the workspace's model registry with the input model versions as its base."""
    return ModelRegistry(
        workspace, read_table(workspace.spark, data_dir, "model_versions")
    )


def model_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read input and registered model weights, preferring the registry for versions in both."""
    input_weights = read_table(spark, data_dir, "model_weights")
    registry = _find_registry(spark, output_dir)
    if registry is None:
        return input_weights
    registered_weights = registry.weights()
    versions = registered_weights.select(*MODEL_KEY).distinct()
    return lookup_join(input_weights, versions, MODEL_KEY, "left_anti").unionByName(
        registered_weights
    )


def serving_endpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the input endpoints, overriding their model versions with any stored version pins."""
    input_endpoints = read_table(spark, data_dir, "serving_endpoints")
    pins_table = output_dir and Workspace(spark, output_dir).snapshot(
        ENDPOINTS_TABLE, input_endpoints.schema
    )
    if not pins_table or not pins_table.exists():
        return input_endpoints
    version_pins = pins_table.read().withColumnRenamed("version", "moved_to")
    endpoints = input_endpoints.join(version_pins, ["endpoint", "model_name"], "left")
    return endpoints.select(
        "endpoint", "model_name", F.coalesce("moved_to", "version").alias("version")
    )


def build_recorded_transport(spark: SparkSession, data_dir: str) -> RecordedTransport:
    """Build a transport that replays the `file_responses` table instead of using the network."""
    return RecordedTransport(read_table(spark, data_dir, "file_responses"))


def _find_registry(spark: SparkSession, output_dir: str | None) -> ModelRegistry | None:
    registry = ModelRegistry(Workspace(spark, output_dir)) if output_dir else None
    return registry if registry and registry.exists() else None


def _with_row_index(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_INDEX, F.col("_metadata.row_index"))
