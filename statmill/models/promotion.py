"""Promote endpoints to their model's latest version unless accuracy regresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.models.evaluation import select_labelled_texts
from statmill.models.weights import MODEL_KEY, compute_logits_per_model
from statmill.operators.joins import lookup_join
from statmill.operators.ranking import top_per_group
from statmill.storage.scratch import materialize


def decide_promotions(
    endpoints: DataFrame, versions: DataFrame, weights: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each endpoint's model, old, candidate and new versions, `action` and both accuracies.

    A version is servable if it is all digits, is registered and has weights. The candidate is the
    highest servable version. The action is the first match among 'not_ready' (no candidate),
    'current', 'held' (the old version classifies more labelled texts correctly) and 'promoted'.
    Only pinned and candidate versions are evaluated, in a single pass over the texts.
    """
    keys = list(MODEL_KEY)
    numeric_versions = (
        weights.select(*keys).distinct().filter(F.col("version").rlike(r"\A[0-9]+\z"))
    )
    servable = numeric_versions.join(versions, keys, "left_semi").join(
        endpoints, "model_name", "left_semi"
    )
    servable = materialize(servable)
    digits = F.regexp_replace("version", r"\A0+", "")
    version_order = [F.length(digits).desc(), digits.desc(), F.asc("version")]
    candidates = top_per_group(servable, ["model_name"], version_order).select(*keys)

    eval_versions = candidates.union(
        servable.join(endpoints, keys, "left_semi")
    ).distinct()
    eval_versions = materialize(eval_versions)
    metrics = _compute_model_accuracy(
        texts, materialize(lookup_join(weights, eval_versions, keys, "left_semi"))
    )
    metrics = materialize(metrics)

    def join_metrics(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            name: f"{prefix}_{name}" for name in ("version", "right", "accuracy")
        }
        return df.join(metrics, keys, "left").withColumnsRenamed(renames)

    pinned = join_metrics(endpoints.select("endpoint", *keys), "old")
    comparison = pinned.join(
        join_metrics(candidates, "candidate"), "model_name", "left"
    )
    old = F.col("old_version")
    candidate = F.col("candidate_version")
    action = (
        F.when(candidate.isNull(), "not_ready")
        .when(old == candidate, "current")
        .when(F.col("old_right") > F.col("candidate_right"), "held")
        .otherwise("promoted")
    )
    return comparison.select(
        "endpoint",
        "model_name",
        old,
        candidate,
        F.when(action == "promoted", candidate).otherwise(old).alias("new_version"),
        action.alias("action"),
        "old_accuracy",
        "candidate_accuracy",
    )


def _compute_model_accuracy(texts: DataFrame, weights: DataFrame) -> DataFrame:
    n_correct = F.count_if((F.col("z") >= 0) == F.col("is_positive"))
    return (
        compute_logits_per_model(select_labelled_texts(texts), weights)
        .groupBy(*MODEL_KEY)
        .agg(n_correct.alias("right"), (n_correct / F.count("*")).alias("accuracy"))
    )
