"""Train a token-weight model on labelled texts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.sentiment import BIAS_TOKEN, NEGATIVE, POSITIVE
from statmill.models.weights import explode_tokens
from statmill.storage.scratch import materialize

# Weights are quantized to this step, so sums are exact and identical texts get identical scores.
_WEIGHT_STEP = 2.0**-20


def train_naive_bayes(labelled: DataFrame, smoothing: float = 3.0) -> DataFrame:
    """Train a multinomial naive Bayes model in one pass and return its `token` and `weight` rows.

    A word's weight is the log ratio of its frequencies in positive and negative texts, with a
    pseudocount of `smoothing` added to each class; the bias is the log ratio of the class priors.
    The result is served like any other token-weight model.
    """
    is_positive = F.col("is_positive")
    is_word = F.col("token") != BIAS_TOKEN
    # An unlabelled placeholder row guarantees a bias term even if the training set is empty.
    placeholder = labelled.sparkSession.range(1).select(F.lit("").alias("text"))
    counts = materialize(
        explode_tokens(
            labelled.select("is_positive", "text").unionByName(
                placeholder, allowMissingColumns=True
            )
        )
        .groupBy("token")
        .agg(
            F.count_if(is_positive).alias("positive"),
            F.count_if(~is_positive).alias("negative"),
        )
    )
    positive = F.col("positive") + smoothing
    negative = F.col("negative") + smoothing
    totals = counts.filter(is_word).agg(F.sum(positive), F.sum(negative)).first()
    log_total_ratio = math.log(totals[0] / totals[1]) if totals[0] else 0.0
    weight = F.log(positive / negative) - F.when(is_word, log_total_ratio).otherwise(
        0.0
    )
    return counts.select("token", _quantize_weight(weight).alias("weight"))


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of texts with a valid human `verdict`."""
    return predictions.filter(F.col("verdict").isin(POSITIVE, NEGATIVE)).agg(
        F.count("*").alias("n_texts"),
        F.avg((F.col("predicted") == F.col("verdict")).cast("double")).alias(
            "accuracy"
        ),
    )


def _quantize_weight(weight: Column) -> Column:
    return F.rint(weight / _WEIGHT_STEP) * _WEIGHT_STEP
