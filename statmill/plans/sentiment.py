"""Jobs for sentiment model scoring, evaluation, monitoring and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.errors import ModelError
from statmill.models import evaluation, monitoring, serving, training
from statmill.models.classifiers import Classifier, WeightsClassifier, score_text
from statmill.models.predictions import PredictionStore
from statmill.models.promotion import decide_promotions
from statmill.models.registry import get_latest_versions
from statmill.models.transformer import EXPORT_FILES, build_transformer_classifier
from statmill.models.weights import (
    DEFAULT_MODEL,
    DEFAULT_VERSION,
    get_max_version,
    get_version_weights,
)
from statmill.notices import log, log_row_count
from statmill.plans.inputs import (
    ENDPOINTS_TABLE,
    model_versions,
    model_weights,
    open_registry,
    serving_endpoints,
)
from statmill.sources.tables import read_table
from statmill.storage.filesystem import Folder
from statmill.storage.scratch import own_scratch
from statmill.storage.workspace import Workspace


def score_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    version: str = DEFAULT_VERSION,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Classify every text and store the predictions.

    Loads a stored model version unless a `classifier` is provided.
    """
    if classifier is None:
        weights = model_weights(spark, data_dir, output_dir)
        classifier = WeightsClassifier.load(weights, model_name, version)
    predictions = score_text(_read_texts(spark, data_dir), classifier, ["text_id"])
    return Workspace(spark, output_dir).snapshot("predictions").replace(predictions)


def score_with_transformer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Classify every text with the ONNX export of a pretrained transformer in `model_dir`."""
    folder = Folder(spark, model_dir)
    missing_files = [name for name in EXPORT_FILES if not folder.contains(name)]
    if missing_files:
        raise ModelError(f"The export in {model_dir} lacks {missing_files}")
    classifier = build_transformer_classifier(folder.qualified(), version)
    return score_texts(spark, data_dir, output_dir, classifier=classifier)


def rescore_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    old_version: str = DEFAULT_VERSION,
    upgraded_on: str = "2024-07-01",
) -> DataFrame:
    """Rescore all texts with the latest model version and upsert the predictions.

    If no predictions are stored yet, the table is seeded with its pre-upgrade state: texts
    created before `upgraded_on`, scored by `old_version`.
    """
    texts = _read_texts(spark, data_dir)
    weights = model_weights(spark, data_dir, output_dir)
    old_classifier = WeightsClassifier.load(weights, model_name, old_version)
    new_classifier = WeightsClassifier.load(
        weights, model_name, get_max_version(weights, model_name)
    )
    pre_upgrade_texts = texts.filter(
        F.col("created_at") < F.lit(upgraded_on).cast("timestamp_ntz")
    )
    store = PredictionStore(Workspace(spark, output_dir))
    store.adopt(score_text(pre_upgrade_texts, old_classifier, ["text_id"]))
    store.merge(score_text(texts, new_classifier, ["text_id"]))
    return store.read()


def answer_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch-score the logged requests and write the responses as JSON Lines."""
    weights = model_weights(spark, data_dir, output_dir)
    endpoints = serving_endpoints(spark, data_dir, output_dir)
    routed_requests = serving.route_requests(
        _read_requests(spark, data_dir), endpoints, weights
    )
    responses = serving.responses(routed_requests, weights)
    export_dir = (
        Workspace(spark, output_dir).snapshot("responses").export(responses, "json")
    )
    return spark.read.json(export_dir, responses.schema)


def latest_model_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the latest version of every model that is registered or served."""
    endpoints = serving_endpoints(spark, data_dir, output_dir)
    return get_latest_versions(endpoints, model_versions(spark, data_dir, output_dir))


def endpoint_version_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which endpoints serve an outdated version and their request counts while outdated."""
    return monitoring.compute_version_lag(
        serving_endpoints(spark, data_dir, output_dir),
        model_versions(spark, data_dir, output_dir),
        _read_requests(spark, data_dir),
    )


def promote_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the latest model version to each endpoint, unless it regresses on labelled texts.

    Version pins are written to `serving_endpoints` and used by scoring jobs with the same
    `output_dir`. Endpoints that are held back or have no version to serve are logged.
    """
    workspace = Workspace(spark, output_dir)
    with own_scratch(spark):
        decisions = decide_promotions(
            serving_endpoints(spark, data_dir, output_dir),
            model_versions(spark, data_dir, output_dir),
            model_weights(spark, data_dir, output_dir),
            _read_texts(spark, data_dir),
        )
        decisions = workspace.snapshot("promotions").replace(decisions)
    version_pins = decisions.select(
        "endpoint", "model_name", F.col("new_version").alias("version")
    )
    workspace.snapshot(ENDPOINTS_TABLE).replace(version_pins)
    blocked_endpoints = decisions.filter(
        F.col("action").isin("held", "not_ready")
    ).select("endpoint", "action")
    log_row_count(blocked_endpoints, "Endpoints that are held or not ready")
    return decisions.drop("model_name")


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    served_version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Replay the logged requests and count label flips between the served and latest versions."""
    weights = model_weights(spark, data_dir, output_dir)
    served_weights = get_version_weights(weights, model_name, served_version)
    latest_weights = get_version_weights(
        weights, model_name, get_max_version(weights, model_name)
    )
    return monitoring.count_label_flips(
        _read_requests(spark, data_dir), served_weights, latest_weights
    )


def sentiment_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Report monthly positive predictions, out-of-vocabulary words and drift from the first month."""
    weights = get_version_weights(
        model_weights(spark, data_dir, output_dir), model_name, version
    )
    return monitoring.compute_monthly_drift(_read_requests(spark, data_dir), weights)


def evaluate_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every stored model version on the human-labelled texts."""
    return evaluation.evaluate(
        _read_texts(spark, data_dir), model_weights(spark, data_dir, output_dir)
    )


def calibrate_sentiment_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a mapping from raw scores to calibrated probabilities for each model version."""
    return evaluation.calibrate(
        _read_texts(spark, data_dir), model_weights(spark, data_dir, output_dir)
    )


def train_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a model on the labelled texts, register it, and score the holdout set.

    Texts whose ID is a multiple of `hold_out_every` form the holdout set. The model is reloaded
    from the registry to score them, and its holdout accuracy is appended to `models/metrics`.
    """
    workspace = Workspace(spark, output_dir)
    texts = _read_texts(spark, data_dir).filter(F.col("text").isNotNull())
    is_holdout = F.col("text_id") % hold_out_every == 0
    weights = training.train_naive_bayes(
        evaluation.select_labelled_texts(texts.filter(~is_holdout))
    )

    registry = open_registry(workspace, data_dir)
    version = (
        registry.register(weights.withColumn("model_name", F.lit(model_name)))
        .first()
        .version
    )

    classifier = WeightsClassifier.load(registry.weights(), model_name, version)
    holdout_texts = texts.filter(is_holdout).withColumnRenamed("label", "verdict")
    scored_texts = score_text(holdout_texts, classifier, ["text_id", "verdict"])
    predictions = scored_texts.withColumnRenamed("label", "predicted")
    stored_predictions = workspace.snapshot("held_out").replace(predictions)
    metrics = training.compute_accuracy(stored_predictions).select(
        F.lit(model_name).alias("model_name"), F.lit(version).alias("version"), "*"
    )
    stored_metrics = workspace.log("models/metrics", metrics.schema).append(metrics)
    log.info("Held-out accuracy: %s", stored_metrics.first().asDict())
    return stored_predictions.drop("verdict")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_texts")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")
