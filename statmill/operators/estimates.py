"""Profile a large archive with approximate quantiles, distinct-count sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.cells import finite_or_null, is_calendar_year

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 5000
# Distinct counts are exact up to 2**14 series, and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def estimate_value_quantiles(df: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of finite values per calendar year."""
    value = finite_or_null(F.col("value"))
    quantiles = F.percentile_approx(
        value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _filter_calendar_years(df)
        .groupBy("year")
        .agg(F.count(value).alias("n_values"), quantiles.alias("quantiles"))
        .filter(F.col("n_values") > 0)
        .select(
            "year",
            "n_values",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def estimate_distinct_series(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series per calendar year, plus a total with a null year.

    The total is computed by merging the yearly sketches, so the input is scanned once. A sketch
    depends only on the set of series, not on duplicates or row order.
    """
    yearly = (
        _filter_calendar_years(df.filter(F.col("series_id").isNotNull()))
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64("series_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    overall = yearly.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        "year", "n_rows", F.theta_sketch_estimate("sketch").alias("approx_series")
    )


def sample_series(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of whole series deterministically, by hashing `series_id` and `seed`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    uniform = F.shiftrightunsigned(F.xxhash64("series_id", F.lit(seed)), 11) / float(
        2**53
    )
    return df.filter(F.col("series_id").isNotNull() & (uniform < fraction))


def _filter_calendar_years(df: DataFrame) -> DataFrame:
    year = F.col("year")
    return df.filter(is_calendar_year(year)).withColumn("year", year.try_cast("int"))
