"""The end-to-end workflow, plus a standalone job for each of its tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.models.registry import ModelRegistry
from statmill.notices import log, log_row_count
from statmill.operators.population import load_records
from statmill.plans import tasks
from statmill.plans.inputs import (
    HOME_URL_SUFFIX,
    read_home_population,
    read_home_snapshot,
    landed_files,
    open_registry,
    build_recorded_transport,
)
from statmill.sources.fetching import (
    DEFAULT_USER_AGENT,
    OnError,
    fetch_texts,
    should_raise,
)
from statmill.sources.tables import has_table, read_table
from statmill.sources.transports import HttpTransport, Transport
from statmill.storage.mirror import Mirror
from statmill.storage.scratch import own_scratch
from statmill.storage.workspace import DEFAULT_SCHEMA, Workspace


def run_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    home_url_suffix: str = HOME_URL_SUFFIX,
    on_error: OnError = "skip",
) -> DataFrame:
    """Set up storage, ingest both sources, publish the reports and register the models.

    A failed task stops all downstream tasks. A rerun with the same `output_dir` downloads only
    missing data. An unavailable source is logged and its existing data is retained; with
    `on_error="raise"` the run fails before any report is published. Returns the best-year report.
    """
    workspace = Workspace(spark, output_dir)
    sources = _recorded_sources(spark, data_dir)
    with own_scratch(spark):
        return _run_workflow_tasks(
            workspace, sources, data_dir, schema, home_url_suffix, on_error
        )


def run_live_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    directory_urls: Sequence[str],
    population_url: str,
    user_agent: str = DEFAULT_USER_AGENT,
    schema: str = DEFAULT_SCHEMA,
    transport: Transport | None = None,
    on_error: OnError = "skip",
) -> DataFrame:
    """Run the workflow against live servers instead of recorded responses.

    Each directory URL must end in '/'. `data_dir` only needs to contain `model_versions` and
    `model_weights`.
    """
    transport = transport or HttpTransport()

    def fetch_all(urls: Sequence[str], id_column: str, text_column: str) -> DataFrame:
        urls_df = spark.range(1).select(F.explode(F.lit(list(urls))).alias("url"))
        return fetch_texts(urls_df, transport, id_column, text_column, user_agent)

    with own_scratch(spark):
        sources = tasks.Sources(
            index_pages=fetch_all(directory_urls, "page_id", "html"),
            api_responses=fetch_all([population_url], "response_id", "body"),
            transport=transport,
            user_agent=user_agent,
        )
        workspace = Workspace(spark, output_dir)
        return _run_workflow_tasks(
            workspace, sources, data_dir, schema, population_url, on_error
        )


def ingest_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    on_error: OnError = "skip",
) -> DataFrame:
    """Sync all source directories, snapshot all population URLs and return each source's status.

    A failed source retains its previously landed data. With `on_error="raise"` the job also fails.
    """
    workspace = Workspace(spark, output_dir)
    tasks.set_up_workspace(workspace, schema)
    with own_scratch(spark):
        outcome_df = tasks.ingest(
            workspace, _recorded_sources(spark, data_dir), on_error
        )
        return workspace.snapshot("ingestion_outcome").replace(outcome_df)


def stop_on_source_outage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: OnError = "skip",
) -> DataFrame:
    """List source outages with their cause and start time. With `on_error="raise"`, fail on any.

    Ingestion and the workflows run the same check with that option. In both modes the rows are
    written to `outages` first. The `OutageError`, if raised, also includes them.
    """
    pages_df, responses_df = (
        read_table(spark, data_dir, name) for name in ("index_pages", "api_responses")
    )
    workspace = Workspace(spark, output_dir)
    landed_df = landed_files(spark, data_dir, output_dir)
    with own_scratch(spark):
        outages_df = tasks.record_outages(workspace, pages_df, responses_df, landed_df)
    if should_raise(on_error):
        tasks.raise_on_outages(workspace)
    log_row_count(outages_df.select("url", "reason"), "Sources that are down")
    return outages_df


def analytics_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Publish the three reports from the landed files and return their union.

    `report` is 'stats', 'best_year' (with its total in `value`) or 'joined'.
    """
    workspace = Workspace(spark, output_dir)
    files_df = landed_files(spark, data_dir, output_dir)
    population_df = read_home_population(spark, data_dir, output_dir)
    workspace.ensure_namespace(schema)
    return tasks.analyse(workspace, files_df, population_df, schema).stacked()


def register_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Smoke-test each pretrained model, register it as a new version and list the full registry.

    Serving endpoints stay on their pinned versions.
    """
    registry = open_registry(Workspace(spark, output_dir), data_dir)
    return registry.overview(_register_pretrained_models(registry, spark, data_dir))


def _run_workflow_tasks(
    workspace: Workspace,
    sources: tasks.Sources,
    data_dir: str,
    schema: str,
    home_url_suffix: str,
    on_error: OnError,
) -> DataFrame:
    log.info("Task 1 of 4: set-up")
    tasks.set_up_workspace(workspace, schema)
    log.info("Task 2 of 4: ingestion")
    tasks.ingest(workspace, sources, on_error)
    log.info("Task 3 of 4: reports")
    home_snapshot = read_home_snapshot(
        workspace.spark, data_dir, workspace.root, home_url_suffix
    )
    # An API response with no records must not block the report that does not depend on them.
    population_df = load_records(home_snapshot, require_data=False)
    reports = tasks.analyse(workspace, Mirror(workspace).files(), population_df, schema)
    log.info("Task 4 of 4: model registration")
    _register_pretrained_models(
        open_registry(workspace, data_dir), workspace.spark, data_dir
    )
    return reports.best_year.orderBy("series_id")


def _recorded_sources(spark: SparkSession, data_dir: str) -> tasks.Sources:
    has_mirror = has_table(spark, data_dir, "landed_files")
    return tasks.Sources(
        index_pages=read_table(spark, data_dir, "index_pages"),
        api_responses=read_table(spark, data_dir, "api_responses"),
        transport=build_recorded_transport(spark, data_dir),
        landed_files=(
            read_table(spark, data_dir, "landed_files") if has_mirror else None
        ),
    )


def _register_pretrained_models(
    registry: ModelRegistry, spark: SparkSession, data_dir: str
) -> DataFrame:
    return tasks.register_pretrained(
        registry, read_table(spark, data_dir, "model_weights")
    )
