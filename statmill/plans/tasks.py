"""The four workflow tasks, which run on either recorded or live inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.concurrency import run_concurrently
from statmill.errors import OutageError
from statmill.models.registry import ModelRegistry
from statmill.notices import Tally, log
from statmill.operators import reports, series_files
from statmill.operators.listings import get_current_listings
from statmill.operators.mirroring import FILE_KEY, summarize_sync
from statmill.operators.outages import find_unavailable_sources
from statmill.sources.fetching import DEFAULT_USER_AGENT, OnError, should_raise
from statmill.sources.transports import Transport
from statmill.storage.mirror import MIRROR_FOLDER, Mirror, materialize_listings
from statmill.storage.snapshots import SNAPSHOT_FOLDER, SnapshotStore
from statmill.storage.workspace import Workspace

# Model version under which the pretrained weights are shipped.
PRETRAINED_VERSION = "1"


@dataclass(frozen=True)
class Sources:
    """Ingestion inputs: fetched index pages, API responses and a transport for file downloads.

    If provided, `landed_files` seeds the mirror when it does not exist yet.
    """

    index_pages: DataFrame
    api_responses: DataFrame
    transport: Transport
    landed_files: DataFrame | None = None
    user_agent: str = DEFAULT_USER_AGENT


@dataclass(frozen=True)
class Reports:
    population_stats: DataFrame
    best_year: DataFrame
    series_population: DataFrame

    def stacked(self) -> DataFrame:
        """Union the three reports, labelled by a `report` column and sorted for display."""
        reports_by_name = {
            "joined": self.series_population,
            "best_year": self.best_year.withColumnRenamed("total_value", "value"),
            "stats": self.population_stats,
        }
        # Break ties on the file row index so the sort can spread duplicates across partitions.
        row_index = F.col("_metadata.row_index").alias("place")
        combined_reports = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                df.select(F.lit(name).alias("report"), "*", row_index)
                for name, df in reports_by_name.items()
            ),
        )
        sorted_reports = combined_reports.orderBy(
            "report", "series_id", F.desc("year"), "value", "place"
        )
        return sorted_reports.drop("place")


def set_up_workspace(workspace: Workspace, schema: str) -> None:
    """Create the catalog schema and both landing folders if they do not exist."""
    workspace.ensure_namespace(schema, [MIRROR_FOLDER, SNAPSHOT_FOLDER])


def ingest(
    workspace: Workspace, sources: Sources, on_error: OnError = "skip"
) -> DataFrame:
    """Sync the mirror and update the snapshots. Returns one row per directory and API URL.

    With `on_error="raise"`, all available data is ingested first, then an `OutageError` is raised
    if any source is unavailable. A failed file download does not count as an outage.
    """
    fail_on_outage = should_raise(on_error)
    steps = [
        partial(step, workspace, sources)
        for step in (_sync_directories, _snapshot_apis)
    ]
    directory_summary, api_summary = run_concurrently(workspace.spark, steps)
    if fail_on_outage:
        landed_files = Mirror(workspace).files()
        record_outages(
            workspace, sources.index_pages, sources.api_responses, landed_files
        )
        raise_on_outages(workspace)
    return directory_summary.unionByName(api_summary, allowMissingColumns=True)


def record_outages(
    workspace: Workspace,
    pages: DataFrame,
    responses: DataFrame,
    landed_files: DataFrame,
) -> DataFrame:
    """Write the unavailable sources to the `outages` table and return them."""
    return workspace.snapshot("outages").replace(
        find_unavailable_sources(pages, responses, landed_files)
    )


def raise_on_outages(workspace: Workspace, max_listed: int = 1000) -> None:
    """Raise an `OutageError` containing all recorded outages, if there are any.

    The message counts all outages by reason and lists the first `max_listed`, one per line.
    """
    outages_table = workspace.snapshot("outages")
    outages = outages_table.read()
    counts = dict(sorted(outages.groupBy("reason").count().collect()))
    if counts:
        reasons = ", ".join(
            f"{n_sources} {reason}" for reason, n_sources in counts.items()
        )
        lines = [
            f"{sum(counts.values())} sources are down ({reasons}); see {outages_table.location()}"
        ]
        for source in outages.orderBy("kind", "url").head(max_listed):
            since_suffix = f" since {source.down_since}" if source.down_since else ""
            lines.append(f"{source.url}: {source.reason}{since_suffix}")
        raise OutageError("\n".join(lines), outages, outages_table.location())


def load_files(
    workspace: Workspace, files: DataFrame, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Load time-series files into a table, warning about unusable files and malformed lines.

    Data quality metrics are collected during the write, so the files are parsed only once.
    """
    is_first_split = F.col("n_before") == 0
    file_checks = Tally(
        {
            "Data files without rows": (F.size("lines") == 0, FILE_KEY),
            "Data files without a value column": (
                is_first_split & ~series_files.has_value_column(),
                FILE_KEY,
            ),
        }
    )
    line_checks = Tally(
        {"Malformed lines": (F.col("is_corrupt"), [*FILE_KEY, "row_no", "raw_line"])}
    )
    load_metrics = Tally({"rows": (F.size("lines") > 0, [])})
    splits = map(
        file_checks.watch,
        map(load_metrics.watch, series_files.split_in_passes(files, FILE_KEY)),
    )
    parsed_batches = (
        line_checks.watch(series_files.parse_lines(split, FILE_KEY)) for split in splits
    )
    output_batches = (batch.select(*columns) for batch in parsed_batches)
    rows = workspace.snapshot(table).replace_in_parts(output_batches)
    if not load_metrics.count("rows"):
        log.warning("No rows were loaded into %s", table)
    file_checks.log()
    line_checks.log()
    return rows


def analyse(
    workspace: Workspace, files: DataFrame, population_records: DataFrame, schema: str
) -> Reports:
    """Load the current files once and publish the three reports as tables in `schema`."""
    columns = [*FILE_KEY, "row_no", "raw_line", *reports.OBSERVATION_COLUMNS]
    series_rows = load_files(
        workspace, series_files.filter_current_files(files), "current_series", columns
    )
    return publish_reports(workspace, series_rows, population_records, schema)


def publish_reports(
    workspace: Workspace,
    series_rows: DataFrame,
    population_records: DataFrame,
    schema: str,
) -> Reports:
    """Publish the three reports on cleaned series and population data as tables in `schema`.

    Tables do not preserve row order, so the reports are sorted only for display.
    """
    year_range = reports.FIRST_YEAR, reports.LAST_YEAR
    stats = reports.compute_range_stats(
        population_records, "year", "population", *year_range
    )
    series_population = reports.join_population(
        reports.filter_series_period(series_rows), population_records
    )
    tables = {
        "population_stats": stats,
        "best_year": reports.select_best_year(reports.yearly_totals(series_rows)),
        "series_population": series_population,
    }
    steps = [
        partial(workspace.publish, report, schema, name)
        for name, report in tables.items()
    ]
    return Reports(**dict(zip(tables, run_concurrently(workspace.spark, steps))))


def register_pretrained(registry: ModelRegistry, weights: DataFrame) -> DataFrame:
    """Register every pretrained model as a new version and return the new model cards."""
    return registry.register(
        weights.filter(F.col("version") == PRETRAINED_VERSION).drop("version")
    )


def _sync_directories(workspace: Workspace, sources: Sources) -> DataFrame:
    mirror = Mirror(workspace)
    if sources.landed_files is not None:
        mirror.adopt(sources.landed_files)
    listings = materialize_listings(get_current_listings(sources.index_pages))
    sync_results = mirror.follow(listings, sources.transport, sources.user_agent)
    summary = summarize_sync(listings, sync_results).withColumnRenamed("dir_url", "url")
    return summary.select(F.lit("directory").alias("kind"), "*")


def _snapshot_apis(workspace: Workspace, sources: Sources) -> DataFrame:
    call_summary = SnapshotStore(workspace).update(sources.api_responses)
    return call_summary.select(
        F.lit("api").alias("kind"),
        "url",
        (~F.col("last_failed")).alias("succeeded"),
        F.col("response_id").isNotNull().cast("bigint").alias("n_stored"),
    )
