"""Compute per-series statistics with outliers removed by iterative sigma clipping."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.cells import is_finite, round_statistic
from statmill.operators.joins import lookup_join
from statmill.operators.ordering import SkewedKeys
from statmill.storage.scratch import materialize

_RESULT_SCHEMA = (
    "series_id string, n_rounds int, n_kept bigint, n_dropped bigint, "
    "mean_value double, stddev_value double"
)
# Added to the threshold so that floating-point error cannot clip values from a constant series.
_TOLERANCE = 0.000001
_MEDIAN_ACCURACY = 100


def compute_clipped_stats(df: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean and sample standard deviation of each series.

    Each iteration drops values more than `deviations` standard deviations from the mean of the
    remaining values, until none are dropped. A regular series runs all its iterations in one task.
    A skewed series is never collected into one task: each iteration is a distributed aggregation.
    """
    if deviations < 1:
        raise ValueError(f"Clipping at {deviations} deviations could drop every value")
    keyed_df = df.filter(F.col("series_id").isNotNull())
    finite_df = keyed_df.select("series_id", "value").filter(is_finite(F.col("value")))
    regular_df, skewed_df = SkewedKeys(keyed_df, ["series_id"]).split(finite_df)
    stats = (
        regular_df.groupBy("series_id")
        .agg(F.collect_list("value").alias("values"))
        .mapInArrow(partial(_clip_in_task, deviations=deviations), _RESULT_SCHEMA)
    )
    if skewed_df is not None:
        stats = stats.unionByName(_clip_across_tasks(skewed_df, deviations))
    return stats.withColumns(
        {c: round_statistic(F.col(c)) for c in ("mean_value", "stddev_value")}
    )


def _clip_in_task(
    batches: Iterator[pa.RecordBatch], deviations: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_series = batch.num_rows
        values = pc.list_flatten(batch["values"]).to_numpy()
        n_values = pc.list_value_length(batch["values"]).to_numpy().astype(np.int64)
        series_idx = np.repeat(np.arange(n_series), n_values)
        n_rounds = np.zeros(n_series, np.int32)
        n_kept = n_values.copy()
        mean = np.zeros(n_series)
        stddev = np.zeros(n_series)
        while len(values):
            count = np.bincount(series_idx, minlength=n_series)
            active = count > 0
            n_kept[active] = count[active]
            mean[active] = (
                np.bincount(series_idx, values, n_series)[active] / count[active]
            )
            # Correct rounding error with the mean residual, so a constant series has an exact mean.
            mean += np.bincount(
                series_idx, values - mean[series_idx], n_series
            ) / np.maximum(count, 1)
            distance = np.abs(values - mean[series_idx])
            sum_squares = np.bincount(series_idx, distance**2, n_series)
            stddev[active] = np.sqrt(sum_squares / np.maximum(count - 1, 1))[active]
            is_outlier = distance > deviations * stddev[series_idx] + _TOLERANCE
            has_outlier = np.bincount(series_idx[is_outlier], minlength=n_series) > 0
            n_rounds += has_outlier
            in_next_round = has_outlier[series_idx] & ~is_outlier
            values = values[in_next_round]
            series_idx = series_idx[in_next_round]
        yield pa.record_batch(
            {
                "series_id": batch["series_id"],
                "n_rounds": n_rounds,
                "n_kept": n_kept,
                "n_dropped": n_values - n_kept,
                "mean_value": mean,
                "stddev_value": pa.array(stddev, mask=n_kept < 2),
            }
        )


def _clip_across_tasks(df: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip skewed series using distributed aggregations.

    The retained values always form an interval, so each iteration only narrows two bounds.
    """
    values = materialize(df)
    bounds = materialize(
        values.groupBy("series_id").agg(
            F.percentile_approx("value", 0.5, _MEDIAN_ACCURACY).alias("median"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    threshold = deviations * F.coalesce("stddev_value", F.lit(0.0)) + _TOLERANCE
    low = F.col("mean_value") - threshold
    high = F.col("mean_value") + threshold
    has_outlier = (F.col("low") < low) | (F.col("high") > high)
    next_bounds = {"low": F.greatest("low", low), "high": F.least("high", high)}
    converged = []
    while not converged or not bounds.isEmpty():
        stats = materialize(_stats_within_bounds(values, bounds))
        converged.append(
            stats.filter(~has_outlier).withColumn("n_rounds", F.lit(len(converged)))
        )
        bounds = (
            stats.filter(has_outlier).withColumns(next_bounds).select(*bounds.columns)
        )
    return reduce(DataFrame.unionByName, converged).drop("median", "low", "high")


def _stats_within_bounds(values: DataFrame, bounds: DataFrame) -> DataFrame:
    is_inlier = F.col("value").between(F.col("low"), F.col("high"))
    inlier_value = F.when(is_inlier, F.col("value"))
    # Centre on the median to keep the sums numerically stable for values far from zero.
    offset = inlier_value - F.col("median")
    return (
        lookup_join(values, bounds, ["series_id"])
        .groupBy("series_id", "median")
        .agg(
            F.count_if(is_inlier).alias("n_kept"),
            F.count_if(~is_inlier).alias("n_dropped"),
            F.min(inlier_value).alias("low"),
            F.max(inlier_value).alias("high"),
            (F.col("median") + F.avg(offset)).alias("mean_value"),
            F.stddev_samp(offset).alias("stddev_value"),
        )
    )
