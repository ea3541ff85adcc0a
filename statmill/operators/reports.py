"""Reports over cleaned time-series rows and yearly population records.

Rows are aggregated by series and year before ranking, so even a heavily skewed series shuffles
only its yearly totals. Years remain strings, as in the source files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.cells import (
    finite_or_null,
    is_calendar_year,
    is_finite,
    round_statistic,
    round_total,
)
from statmill.operators.joins import lookup_join
from statmill.operators.ranking import with_group_row_number, top_per_group, top_rows

# Standard report defaults: the year range for statistics, and the series to report in detail.
FIRST_YEAR = 2013
LAST_YEAR = 2018
REPORT_SERIES = "PRS30006032"
REPORT_PERIOD = "Q01"

OBSERVATION_KEY = ("series_id", "year", "period")
OBSERVATION_COLUMNS = (*OBSERVATION_KEY, "value")


def compute_range_stats(
    df: DataFrame, key: str, column: str, low: int, high: int
) -> DataFrame:
    """Compute the mean and sample standard deviation of `column` where `key` is in [low, high]."""
    return df.filter(F.col(key).between(low, high)).agg(
        F.avg(column).alias(f"mean_{column}"),
        F.stddev_samp(column).alias(f"stddev_{column}"),
    )


def yearly_totals(df: DataFrame) -> DataFrame:
    """Sum values by series and year across all periods. Also supports streaming DataFrames."""
    return df.groupBy("series_id", "year").agg(
        round_total(F.sum("value")).alias("total_value"),
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
    )


def select_best_year(totals_df: DataFrame) -> DataFrame:
    """Select the year with the highest total per series, breaking ties by earliest year."""
    best_df = top_per_group(totals_df, ["series_id"], _best_year_order("total_value"))
    return best_df.select("series_id", "year", "total_value")


def best_year(df: DataFrame) -> DataFrame:
    """Return the year with the highest sum of values per series, ordered by series."""
    return select_best_year(yearly_totals(df)).orderBy("series_id")


def rank_years(df: DataFrame) -> DataFrame:
    """Rank the yearly totals within each series. The best year has `year_rank` 1."""
    totals_df = yearly_totals(df).select("series_id", "year", "total_value")
    return with_group_row_number(
        totals_df, ["series_id"], _best_year_order("total_value"), "year_rank"
    )


def top_series_per_year(df: DataFrame, k: int) -> DataFrame:
    """Return the `k` series with the highest totals in each year."""
    totals_df = yearly_totals(df.dropna(subset=["series_id", "year"]))
    non_null_df = totals_df.filter(F.col("total_value").isNotNull())
    top_df = top_per_group(
        non_null_df, ["year"], [F.desc("total_value"), F.asc("series_id")], k
    )
    return top_df.select("year", "place", "series_id", "total_value")


def top_observations(df: DataFrame, k: int) -> DataFrame:
    """Return the `k` rows with the highest finite values."""
    finite_df = df.select(*OBSERVATION_COLUMNS).filter(is_finite(F.col("value")))
    order_by = [F.desc("value"), *map(F.asc, OBSERVATION_KEY)]
    return top_rows(finite_df, order_by, k).select("place", *OBSERVATION_COLUMNS)


def series_range_stats(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute the count, mean and sample stddev of each series' finite values in a year range."""
    year = F.col("year")
    value = finite_or_null(F.col("value"))
    in_range = year.between(f"{first_year:04d}", f"{last_year:04d}") & is_calendar_year(
        year
    )
    return (
        df.filter(F.col("series_id").isNotNull() & in_range)
        .groupBy("series_id")
        .agg(
            F.count(value).alias("n_values"),
            round_statistic(F.avg(value)).alias("mean_value"),
            round_statistic(F.stddev_samp(value)).alias("stddev_value"),
        )
        .filter(F.col("n_values") > 0)
    )


def join_population(df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Add `population` by joining on year as a string, producing one row per matching record."""
    return lookup_join(df, _with_string_year(population_df), ["year"]).select(
        *df.columns, "population"
    )


def filter_series_period(
    df: DataFrame,
    series_id: str = REPORT_SERIES,
    period: str = REPORT_PERIOD,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Filter observations to a single series and period."""
    filtered_df = df.filter(
        (F.col("series_id") == series_id) & (F.col("period") == period)
    )
    return filtered_df.select(*OBSERVATION_COLUMNS, *extra_columns)


def build_series_report(
    df: DataFrame,
    population_df: DataFrame,
    series_id: str = REPORT_SERIES,
    period: str = REPORT_PERIOD,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Join the values for one series and period with the yearly population, latest year first.

    `tie_breakers` are columns that distinguish otherwise equal rows, so that the sort can
    distribute them across partitions.
    """
    # A global sort reads its input twice. Shuffling the few filtered rows first avoids a second scan.
    rebalanced_df = filter_series_period(df, series_id, period, tie_breakers).hint(
        "rebalance"
    )
    return (
        join_population(rebalanced_df, population_df)
        .orderBy(F.desc("year"), "value", "population", *tie_breakers)
        .drop(*tie_breakers)
    )


def compute_per_capita(df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Join each row with its year's population and compute the value per million people."""
    joined_df = join_population(df.select(*OBSERVATION_COLUMNS), population_df)
    return joined_df.withColumn("per_million", _per_million("value"))


def best_year_per_capita(df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Return the year with the highest total per million people for each series."""
    finite_df = df.filter(F.col("series_id").isNotNull()).withColumn(
        "value", finite_or_null(F.col("value"))
    )
    totals_df = (
        yearly_totals(finite_df)
        .filter(F.col("n_values") > 0)
        .drop("n_rows", "n_values")
    )
    lookup_df = _max_population_per_year(population_df.filter(F.col("population") > 0))
    rates_df = join_population(totals_df, lookup_df).withColumn(
        "per_million", _per_million("total_value")
    )
    return top_per_group(rates_df, ["series_id"], _best_year_order("per_million")).drop(
        "place"
    )


def correlate_with_population(
    df: DataFrame, population_df: DataFrame, period: str
) -> DataFrame:
    """Compute the Pearson correlation between one period's values and population, per series.

    The correlation is null if there are fewer than three years or either variable is constant.
    """
    yearly_df = (
        df.filter(F.col("series_id").isNotNull() & (F.col("period") == period))
        .groupBy("series_id", "year")
        .agg(F.max(finite_or_null(F.col("value"))).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    lookup_df = _max_population_per_year(
        population_df.filter(F.col("population").isNotNull())
    )
    is_defined = (
        (F.count("*") >= 3)
        & (F.min("value") < F.max("value"))
        & (F.min("population") < F.max("population"))
    )
    correlation = F.try_divide(
        F.covar_pop("value", "population"),
        F.stddev_pop("value") * F.stddev_pop("population"),
    )
    return (
        join_population(yearly_df, lookup_df)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_years"),
            F.when(is_defined, round_statistic(correlation)).alias("correlation"),
        )
    )


def check_year_coverage(df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Report, for each year in either input, whether the population join drops or duplicates rows."""
    series_counts_df = df.groupBy("year").agg(
        F.count("*").alias("n_rows"), F.count_distinct("series_id").alias("n_series")
    )
    record_counts_df = (
        _with_string_year(population_df)
        .groupBy("year")
        .agg(F.count("*").alias("n_records"))
    )
    counts_df = (
        series_counts_df.unionByName(record_counts_df, allowMissingColumns=True)
        .groupBy("year")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_series", "n_records")))
        .fillna(0)
    )
    is_year_null = F.col("year").isNull()
    n_rows = F.col("n_rows")
    n_records = F.col("n_records")
    coverage = (
        F.when(is_year_null, "no_year")
        .when(n_records == 0, "no_population")
        .when(n_rows == 0, "no_series")
        .when(n_records > 1, "multiplied")
        .otherwise("matched")
    )
    n_pairs = F.when(is_year_null, 0).otherwise(n_rows * n_records)
    return counts_df.withColumns({"n_pairs": n_pairs, "coverage": coverage})


def _best_year_order(measure: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last("year")]


def _with_string_year(population_df: DataFrame) -> DataFrame:
    return population_df.select(
        F.col("year").cast("string").alias("year"), "population"
    )


def _max_population_per_year(population_df: DataFrame) -> DataFrame:
    return population_df.groupBy("year").agg(F.max("population").alias("population"))


def _per_million(column: str) -> Column:
    return F.try_divide(F.col(column) * 1_000_000, F.col("population"))
