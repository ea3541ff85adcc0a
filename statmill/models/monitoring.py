"""Monitor served models using their request logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.sentiment import BIAS_TOKEN, prediction_confidence, label_of
from statmill.functions.versions import version_number
from statmill.models.serving import explode_request_texts
from statmill.models.weights import (
    normalize_by_copies,
    sum_token_weights,
    join_token_weights,
)
from statmill.operators.joins import lookup_join
from statmill.storage.scratch import materialize

# Drift compares histograms of z, rounded down and clamped to these bins.
_DRIFT_BINS = range(-5, 5)


def compute_version_lag(
    endpoints: DataFrame, versions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute how far each endpoint's pinned version lags, and how many requests were affected."""
    pinned = endpoints.select(
        "endpoint", "model_name", F.col("version").alias("pinned")
    )
    is_newer = version_number(F.col("version")) > version_number(F.col("pinned"))
    version_status = materialize(
        lookup_join(versions, pinned, ["model_name"])
        .groupBy("endpoint")
        .agg(
            F.bool_or(F.col("version") == F.col("pinned")).alias("is_registered"),
            F.count_if(is_newer).alias("n_newer"),
            F.min(F.when(is_newer, F.col("registered_at"))).alias("outdated_since"),
        )
    )
    distinct_requests = requests.select(
        "request_id", "endpoint", "received_at"
    ).distinct()
    traffic = (
        lookup_join(distinct_requests, version_status, ["endpoint"], "left")
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("received_at") >= F.col("outdated_since")).alias(
                "n_outdated"
            ),
        )
    )
    lag = endpoints.join(version_status, "endpoint", "left").join(
        traffic, "endpoint", "left"
    )
    return lag.fillna(False).fillna(0)


def count_label_flips(
    requests: DataFrame, old_weights: DataFrame, new_weights: DataFrame
) -> DataFrame:
    """Count logged texts by endpoint, label under `old_weights` and label under `new_weights`.

    The two versions share one lookup table, so each text is tokenised once.
    """
    combined_weights = old_weights.select("token", F.col("weight").alias("old")).join(
        new_weights.select("token", F.col("weight").alias("new")), "token", "full"
    )
    logits = (
        join_token_weights(
            _non_null_request_texts(requests, "endpoint"), combined_weights
        )
        .groupBy("request_id", "endpoint", "position")
        .agg(
            sum_token_weights("old").alias("old"), sum_token_weights("new").alias("new")
        )
    )
    old_z, new_z = F.col("old"), F.col("new")
    return logits.groupBy(
        "endpoint",
        label_of(old_z).alias("old_label"),
        label_of(new_z).alias("new_label"),
    ).agg(
        F.count("*").alias("n_texts"),
        F.avg(prediction_confidence(old_z)).alias("mean_old_score"),
        F.avg(prediction_confidence(new_z)).alias("mean_new_score"),
    )


def compute_monthly_drift(requests: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the positive rate, out-of-vocabulary rate and drift of `z` for each month.

    Drift is the total variation distance between the month's histogram and the first month's.
    """
    with_month = requests.withColumn(
        "month", F.trunc(F.col("received_at").cast("date"), "month")
    )
    is_word = F.col("token") != BIAS_TOKEN
    texts = (
        join_token_weights(_non_null_request_texts(with_month, "month"), weights)
        .groupBy("request_id", "month", "position")
        .agg(
            sum_token_weights().alias("z"),
            normalize_by_copies(F.count_if(is_word)).alias("n_words"),
            normalize_by_copies(F.count_if(is_word & F.col("weight").isNull())).alias(
                "n_unknown"
            ),
        )
    )
    z, n_texts = F.col("z"), F.count("*")
    z_bin = F.least(
        F.greatest(F.floor(z), F.lit(_DRIFT_BINS[0])), F.lit(_DRIFT_BINS[-1])
    )
    monthly = texts.groupBy("month").agg(
        n_texts.alias("n_texts"),
        (F.count_if(z >= 0) / n_texts).alias("positive_share"),
        F.try_divide(F.sum("n_unknown"), F.sum("n_words")).alias("unknown_share"),
        F.array(*(F.count_if(z_bin == b) / n_texts for b in _DRIFT_BINS)).alias(
            "shares"
        ),
    )
    # The unpartitioned window is safe: there is only one row per calendar month.
    with_baseline = monthly.withColumn(
        "first_shares", F.first("shares").over(Window.orderBy("month"))
    )
    differences = F.zip_with(
        "shares", "first_shares", lambda current, baseline: F.abs(current - baseline)
    )
    drift = (
        F.aggregate(
            differences, F.lit(0.0), lambda total, difference: total + difference
        )
        / 2
    )
    return with_baseline.withColumn("drift", drift).drop("shares", "first_shares")


def _non_null_request_texts(requests: DataFrame, column: str) -> DataFrame:
    return explode_request_texts(requests, column).filter(F.col("text").isNotNull())
