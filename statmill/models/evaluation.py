"""Evaluate and calibrate every model version on human-labelled texts."""

import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.sentiment import NEGATIVE, POSITIVE
from statmill.models.weights import MODEL_KEY, compute_logits_per_model

_CALIBRATION_SCHEMA = (
    "model_name string, version string, n_texts bigint, "
    "slope double, intercept double, log_loss double"
)
_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-10


def select_labelled_texts(texts: DataFrame) -> DataFrame:
    """Return `text_id`, `text` and `is_positive` for the non-null texts with a valid label."""
    labelled = texts.where(
        F.col("text").isNotNull() & F.col("label").isin(POSITIVE, NEGATIVE)
    )
    return labelled.select(
        "text_id", "text", (F.col("label") == POSITIVE).alias("is_positive")
    )


def evaluate(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and exact ROC AUC for each model version.

    The AUC counts concordant pairs without materialising them: first across the values of `z`
    within each bin, then across bins. No single task sorts all of a version's texts.
    """
    is_positive = F.col("is_positive")
    predicted_positive = F.col("z") >= 0
    by_z = (
        compute_logits_per_model(select_labelled_texts(texts), weights)
        .groupBy(*MODEL_KEY, "z")
        .agg(
            F.count_if(is_positive & predicted_positive).alias("tp"),
            F.count_if(~is_positive & predicted_positive).alias("fp"),
            F.count_if(~is_positive & ~predicted_positive).alias("tn"),
            F.count_if(is_positive & ~predicted_positive).alias("fn"),
        )
    )
    ties = by_z.withColumns(
        {
            "band": _logit_bin(F.col("z")),
            "wins": _positive_count() * _negative_count() / 2,
        }
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(ties, [*MODEL_KEY, "band"], "z"), MODEL_KEY, "band"
    )
    metrics = totals.select(
        *MODEL_KEY,
        "tp",
        "fp",
        "tn",
        "fn",
        ((F.col("tp") + F.col("tn")) / (_positive_count() + _negative_count())).alias(
            "accuracy"
        ),
        F.try_divide("wins", _positive_count() * _negative_count()).alias("auc"),
    )
    return _include_all_versions(metrics, weights).fillna(0, ["tp", "fp", "tn", "fn"])


def calibrate(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Fit a logistic curve (Platt scaling) that maps `z` to a probability for each model version.

    Spark aggregates the texts to a count and a mean `z` per label and bin, and the two parameters
    are fitted to that histogram, whose size does not grow with the number of texts.
    """
    histogram = (
        compute_logits_per_model(select_labelled_texts(texts), weights)
        .groupBy(*MODEL_KEY, "is_positive", _logit_bin(F.col("z")).alias("band"))
        .agg(F.count("*").alias("n_texts"), F.avg("z").alias("z"))
    )
    fitted = histogram.groupBy(*MODEL_KEY).applyInPandas(
        _fit_platt_scaling, _CALIBRATION_SCHEMA
    )
    return _include_all_versions(fitted, weights).fillna(0, ["n_texts"])


def _logit_bin(z: Column) -> Column:
    """Return a bin index that increases with `z`. Values in a bin are within 0.025% of each other."""
    return F.floor(F.asinh(z * 2**20) * 2**12)


def _positive_count() -> Column:
    return (F.col("tp") + F.col("fn")).cast("double")


def _negative_count() -> Column:
    return (F.col("fp") + F.col("tn")).cast("double")


def _merge_auc_partials(
    partials: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC counts, pairing each partial's positives with all lower-ranked negatives."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant = F.col("wins") + _positive_count() * F.coalesce(
        F.sum(_negative_count()).over(preceding), F.lit(0.0)
    )
    sums = (F.sum(name).alias(name) for name in ("tp", "fp", "tn", "fn", "wins"))
    return partials.withColumn("wins", concordant).groupBy(*keys).agg(*sums)


def _include_all_versions(results: DataFrame, weights: DataFrame) -> DataFrame:
    return weights.select(*MODEL_KEY).distinct().join(results, list(MODEL_KEY), "left")


def _fit_platt_scaling(histogram: pd.DataFrame) -> pd.DataFrame:
    """Minimise the log loss plus half the squared slope, using damped Newton steps."""
    counts = histogram["n_texts"].to_numpy(float)
    result = histogram.iloc[:1][list(MODEL_KEY)].assign(
        n_texts=histogram["n_texts"].sum()
    )
    if histogram["is_positive"].nunique() < 2:
        return result.assign(slope=np.nan, intercept=np.nan, log_loss=np.nan)
    sign = np.where(histogram["is_positive"], 1.0, -1.0)
    inputs = np.column_stack([histogram["z"] * sign, sign])
    penalty = np.diag([1.0, 0.0])

    def loss(parameters: np.ndarray) -> float:
        return counts @ np.logaddexp(0, -inputs @ parameters)

    def objective(parameters: np.ndarray) -> float:
        return loss(parameters) + parameters[0] ** 2 / 2

    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, inputs @ coefs))
        gradient = penalty @ coefs - inputs.T @ (counts * error_prob)
        hessian = (
            penalty + (inputs.T * (counts * error_prob * (1 - error_prob))) @ inputs
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _CONVERGENCE_TOLERANCE and objective(
            coefs - step
        ) > objective(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
    else:
        warnings.warn(
            f"A calibration had not converged after {_MAX_NEWTON_STEPS} steps"
        )
    return result.assign(
        slope=coefs[0], intercept=coefs[1], log_loss=loss(coefs) / counts.sum()
    )
