"""Cluster time series by shape, independent of level and scale."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.concurrency import run_concurrently
from statmill.notices import log
from statmill.operators.joins import lookup_join
from statmill.operators.quarterly import quarter_columns, pivot_periods
from statmill.storage.scratch import materialize

# A series whose yearly means span less than this is treated as constant and cannot be standardized.
_MIN_SPAN = 0.000001
# K-means can converge to a poor local optimum, so keep the best of several initializations.
_N_STARTS = 4
_MAX_ITERATIONS = 100


def build_profiles(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return each series' yearly means, standardized to zero mean and unit variance.

    Series with a missing year or constant yearly means are excluded.
    """
    total = sum(F.coalesce(value, F.lit(0.0)) for value in quarter_columns())
    n_observed = sum(value.isNotNull().cast("int") for value in quarter_columns())
    mean = F.col("mean")
    years = range(first_year, last_year + 1)
    is_usable = (F.count("*") == len(years)) & (F.max(mean) - F.min(mean) >= _MIN_SPAN)
    series_stats = (
        pivot_periods(df)
        .filter(F.col("year").between(first_year, last_year))
        .select("series_id", "year", (total / n_observed).alias("mean"))
        .groupBy("series_id")
        .agg(
            F.array(
                *(F.max(F.when(F.col("year") == year, mean)) for year in years)
            ).alias("means"),
            F.avg(mean).alias("centre"),
            F.stddev_pop(mean).alias("spread"),
            is_usable.alias("usable"),
        )
    )
    profile = F.transform(
        "means", lambda value: (value - F.col("centre")) / F.col("spread")
    )
    return series_stats.filter("usable").select("series_id", profile.alias("profile"))


def cluster_series(
    df: DataFrame, first_year: int, last_year: int, n_clusters: int, seed: int = 0
) -> DataFrame:
    """Assign each series profile a k-means `cluster` and compute its `distance` to the centroid."""
    profiles = materialize(build_profiles(df, first_year, last_year))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Spark's k-means fails unless it can initialize every cluster with a distinct point.
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        assignments = (
            _fit_best_kmeans(features_df, k, seed)
            .transform(features_df)
            .drop("features")
        )
    means = [
        F.avg(F.col("profile")[index]) for index in range(last_year - first_year + 1)
    ]
    centroids = assignments.groupBy("cluster").agg(F.array(*means).alias("centre"))
    return lookup_join(assignments, centroids, ["cluster"]).select(
        "series_id",
        "cluster",
        _euclidean_distance(F.col("profile"), F.col("centre")).alias("distance"),
    )


def _fit_best_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    def fit(run: int) -> KMeansModel:
        # Each initialization step finds at least one new point, even among near-duplicates.
        kmeans = KMeans(k=k, initSteps=k - 1, maxIter=_MAX_ITERATIONS, seed=seed + run)
        return kmeans.setPredictionCol("cluster").fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, [partial(fit, run) for run in range(_N_STARTS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("K-means had not settled after %d iterations", _MAX_ITERATIONS)
    return best_model


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
