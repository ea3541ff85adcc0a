"""Reports on the time-series archive. All periods are included and rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from statmill.operators import reports
from statmill.plans.inputs import (
    ROW_INDEX,
    read_archive,
    read_home_population,
    read_series_rows,
)
from statmill.storage.workspace import DEFAULT_SCHEMA


def best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the highest total value for each series, ordered by series."""
    return reports.best_year(read_archive(spark, data_dir))


def series_population_report(
    spark: SparkSession,
    data_dir: str,
    series_id: str = reports.REPORT_SERIES,
    period: str = reports.REPORT_PERIOD,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Join one series' values for one period with the yearly population, latest year first.

    If `publish_clean_series` has published this archive, in `output_dir` or else in the catalog,
    reads only the requested series from that table, plus any archive files added since.
    """
    series_rows = read_series_rows(spark, data_dir, series_id, output_dir, schema)
    population_records = read_home_population(spark, data_dir, output_dir)
    return reports.build_series_report(
        series_rows, population_records, series_id, period, [ROW_INDEX]
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum values by series and year. The best-year report is derived from these totals."""
    return reports.yearly_totals(read_archive(spark, data_dir))


def rank_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' years by total value in descending order."""
    return reports.rank_years(read_archive(spark, data_dir))


def top_series_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top `k` series by total value in each year."""
    return reports.top_series_per_year(read_archive(spark, data_dir), k)


def top_observations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the archive's top `k` observations by value, as a quick check for unit errors."""
    return reports.top_observations(read_archive(spark, data_dir), k)


def series_range_stats(
    spark: SparkSession,
    data_dir: str,
    first_year: int = reports.FIRST_YEAR,
    last_year: int = reports.LAST_YEAR,
) -> DataFrame:
    """Compute each series' mean and sample standard deviation over a range of years."""
    return reports.series_range_stats(
        read_archive(spark, data_dir), first_year, last_year
    )


def series_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row with its year's population and compute the value per million people."""
    return reports.compute_per_capita(
        read_archive(spark, data_dir), read_home_population(spark, data_dir)
    )


def best_year_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' best year after normalizing by population."""
    series_rows = read_archive(spark, data_dir)
    population_records = read_home_population(spark, data_dir)
    return reports.best_year_per_capita(series_rows, population_records)


def population_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per year, which rows a join with the population data would drop or duplicate."""
    return reports.check_year_coverage(
        read_archive(spark, data_dir), read_home_population(spark, data_dir)
    )


def series_population_correlation(
    spark: SparkSession, data_dir: str, period: str = reports.REPORT_PERIOD
) -> DataFrame:
    """Compute the correlation between each series' values for one period and the population."""
    series_rows = read_archive(spark, data_dir)
    population_records = read_home_population(spark, data_dir)
    return reports.correlate_with_population(series_rows, population_records, period)
