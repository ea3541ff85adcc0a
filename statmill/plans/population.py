"""Jobs that process population API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.responses import parse_data_elements
from statmill.notices import log_row_count
from statmill.operators import population
from statmill.operators.reports import FIRST_YEAR, LAST_YEAR, compute_range_stats
from statmill.plans.inputs import HOME_URL_SUFFIX, read_home_population
from statmill.sources.tables import SCHEMAS, empty_table, has_table, read_table
from statmill.storage.scratch import own_scratch
from statmill.storage.snapshots import (
    BUCKET_BYTES,
    POPULATION_FILE,
    SnapshotExport,
    SnapshotFile,
    SnapshotStore,
)
from statmill.storage.workspace import Workspace


def snapshot_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the latest valid response per URL. Invalid responses never overwrite a snapshot."""
    workspace = Workspace(spark, output_dir)
    n_records = F.array_size(parse_data_elements(F.col("body"))).alias("n_records")
    with own_scratch(spark):
        call_summary = SnapshotStore(workspace).update(_read_responses(spark, data_dir))
        snapshot_results = call_summary.select(
            "url", "response_id", "fetched_at", n_records, "n_rejected", "last_failed"
        )
        return workspace.snapshot("snapshot_outcome").replace(snapshot_results)


def export_population_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Update the snapshots, export them as JSON Lines, and log URLs that have no snapshot.

    `bucket_bytes` is the target file size. Returns the lines read back from the exported files.
    """
    workspace = Workspace(spark, output_dir)
    store = SnapshotStore(workspace)
    export = SnapshotExport(workspace)
    with own_scratch(spark):
        call_summary = store.update(_read_responses(spark, data_dir))
        log_row_count(
            call_summary.filter(F.col("body").isNull()).select("url"),
            "Population urls without a snapshot",
        )
    export.replace(store.read(), bucket_bytes)
    return export.read().withColumn(
        "n_records", F.array_size(parse_data_elements(F.col("json_line")))
    )


def extract_population_snapshot(
    spark: SparkSession, output_dir: str, url: str
) -> DataFrame:
    """Copy one URL's exported snapshot to a file that `report_from_files` can read."""
    return SnapshotExport(Workspace(spark, output_dir)).extract(url)


def publish_population_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_suffix: str = HOME_URL_SUFFIX,
) -> DataFrame:
    """Publish one nation's snapshot to `population_data/population_data.json` for downstream use.

    Uses responses whose URL ends with `url_suffix`, which may be a full URL. The file is seeded
    from the `population_file` table if it exists. Returns the records read back from the file.
    """
    workspace = Workspace(spark, output_dir)
    snapshot_file = SnapshotFile(workspace)
    seed_snapshot = empty_table(spark, SCHEMAS["population_file"])
    if has_table(spark, data_dir, "population_file"):
        seed_snapshot = read_table(spark, data_dir, "population_file")
    snapshot_file.update(
        _read_responses(spark, data_dir).filter(F.col("url").endswith(url_suffix)),
        seed_snapshot,
    )
    records = population.flatten_records(snapshot_file.read()).select(
        "position",
        "year",
        "population",
        "response_id",
        F.lit(POPULATION_FILE).alias("path"),
    )
    return workspace.snapshot("population_data_records").replace(records)


def load_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every URL's snapshot into a typed yearly table, and log URLs with no records."""
    responses = _read_responses(spark, data_dir)
    records = population.flatten_records(_select_snapshots(responses))
    stored_records = (
        Workspace(spark, output_dir).snapshot("population").replace(records)
    )
    urls_without_records = (
        responses.select("url").distinct().join(stored_records, "url", "left_anti")
    )
    log_row_count(urls_without_records, "Population urls that give no records")
    return stored_records


def population_stats(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the home population's mean and sample standard deviation over a range of years."""
    records = read_home_population(spark, data_dir)
    return compute_range_stats(records, "year", "population", first_year, last_year)


def population_stats_by_nation(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the same statistics as `population_stats` for every nation's current snapshot."""
    return population.compute_stats_per_url(
        _read_responses(spark, data_dir), first_year, last_year
    )


def check_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each response can be loaded, and count its invalid records."""
    return population.validate_responses(_read_responses(spark, data_dir))


def infer_population_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each snapshot's record schema from its JSON body."""
    return population.infer_fields(_select_snapshots(_read_responses(spark, data_dir)))


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that changed between responses. Snapshots do not retain this history."""
    return population.find_population_revisions(_read_responses(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _select_snapshots(responses: DataFrame) -> DataFrame:
    return population.summarize_calls(responses).select("url", "body")
