"""Streaming jobs for time-series observations and their revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.operators import reports, revisions
from statmill.operators.cleaning import clean_series
from statmill.operators.joins import bloom_prefilter
from statmill.operators.redelivery import drop_redelivered
from statmill.plans.inputs import read_home_population
from statmill.streaming.runner import StreamJob


def stream_best_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the best-year report as archive rows arrive.

    The streaming state holds the yearly totals. Values may be negative, so each series affected by
    a batch is re-ranked across all its years.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        rows = clean_series(job.read(data_dir, "series_rows"))
        totals = reports.yearly_totals(rows).select("series_id", "year", "total_value")
        totals_table = job.workspace.keyed(
            "yearly_totals", totals.schema, ["series_id", "year"]
        )
        report = job.workspace.keyed("best_year", totals.schema, ["series_id"])

        def recompute_best_year(updates: DataFrame, _: int) -> None:
            totals_table.upsert(updates)
            affected_totals = bloom_prefilter(
                totals_table.read(), updates.select("series_id")
            )
            report.upsert(reports.select_best_year(affected_totals))

        job.handle(totals, "best_year", recompute_best_year)
    return report.read()


def stream_latest_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each revised observation's latest value, handling late and duplicate releases.

    Rows missing a series, year or period are quarantined in `rejected_revisions`.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        releases = job.read(data_dir, "series_revisions")
        job.append(
            releases.filter(~revisions.has_observation_key()), "rejected_revisions"
        )
        latest = revisions.get_latest_revisions_with_counts(clean_series(releases))
        table = job.upsert(latest, "latest_observations", list(reports.OBSERVATION_KEY))
    return table.read()


def stream_series_population(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
    period: str = reports.REPORT_PERIOD,
) -> DataFrame:
    """Deduplicate the revisions for `period`, join yearly population and append the result."""
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        observations = (
            clean_series(job.read(data_dir, "series_revisions"))
            .filter(F.col("period") == period)
            .select("revision_id", *reports.OBSERVATION_COLUMNS)
            .transform(drop_redelivered, "revision_id")
        )
        joined = reports.join_population(
            observations, read_home_population(spark, data_dir)
        )
        read_joined = job.append(joined, "released_with_population")
    return read_joined()
