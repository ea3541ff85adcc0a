"""Time-series analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from statmill.operators import clipping, clustering, forecasting, quarterly
from statmill.plans.inputs import read_archive


def best_complete_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' best year among years with all four quarters, counting each quarter once."""
    return quarterly.best_complete_year(read_archive(spark, data_dir))


def missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series that make a yearly total incomplete."""
    return quarterly.missing_quarters(read_archive(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's year-over-year change and rolling four-quarter sum."""
    return quarterly.compute_year_over_year(read_archive(spark, data_dir))


def quarterly_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarters into columns per series and year, and check the annual average against them."""
    return quarterly.build_wide_table(read_archive(spark, data_dir))


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series."""
    return quarterly.fit_trends(read_archive(spark, data_dir))


def seasonally_adjust_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each series so that consecutive quarters are comparable."""
    return quarterly.seasonally_adjust(read_archive(spark, data_dir))


def clipped_series_stats(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each series' mean and sample standard deviation, excluding outliers."""
    return clipping.compute_clipped_stats(read_archive(spark, data_dir), deviations)


def forecast_series(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Forecast the four quarters of `year` for each series, using the history of all series."""
    return forecasting.forecast(read_archive(spark, data_dir), year)


def cluster_series(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2014,
    last_year: int = 2023,
    n_clusters: int = 5,
) -> DataFrame:
    """Cluster series with similar patterns over a year range, regardless of level and scale."""
    archive_df = read_archive(spark, data_dir)
    return clustering.cluster_series(archive_df, first_year, last_year, n_clusters)
