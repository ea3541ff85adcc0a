"""Tests for sentiment model scoring, registration, training and calibration on synthetic texts."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmill.definitions import prepend_shared_views
from statmill.errors import ModelError
from statmill.models.classifiers import BatchClassifier, WeightsClassifier, score_text
from statmill.models.registry import SAMPLE_TEXTS, ModelRegistry
from statmill.models.weights import DEFAULT_MODEL
from statmill.plans import sentiment
from statmill.plans.workflow import register_model
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    assert_same_rows,
    at_minute,
    make_df,
    collect_rows,
    run_sql,
    sorted_rows,
    stop_before_writing,
)

WEIGHTS = {"great": 2.0, "easy": 1.0, "slow": -1.0, "broken": -2.0}
EXPECTED_PREDICTIONS = {
    "Great and easy!": ("POSITIVE", 0.952574),
    "slow, but great": ("POSITIVE", 0.731059),
    "Broken.": ("NEGATIVE", 0.880797),
    "slow_slow2slow'easy": ("NEGATIVE", 0.880797),
    "gréat <bias>": ("POSITIVE", 0.5),
    "so " * 100_000 + "slow": ("NEGATIVE", 0.731059),
    "": ("POSITIVE", 0.5),
    None: (None, None),
}


def make_reviews(texts, labels=None):
    return [
        (n, at_minute(0), text, labels and labels[n]) for n, text in enumerate(texts)
    ]


def make_model_weights(name, version, weights):
    return [(name, version, token, weight) for token, weight in weights.items()]


def test_score_texts_uses_requested_version_and_stores_predictions(
    spark, data_dir, output_dir
):
    weights = make_model_weights("m", "2", WEIGHTS) + make_model_weights(
        "m", "1", {"great": -9.0}
    )
    add_rows(
        data_dir, review_texts=make_reviews(EXPECTED_PREDICTIONS), model_weights=weights
    )
    sentiment.score_texts(spark, data_dir, output_dir, model_name="m", version="2")
    stored_df = (
        Workspace(spark, output_dir).snapshot("predictions").read().orderBy("text_id")
    )
    assert collect_rows(stored_df.select("label", F.round("score", 6))) == list(
        EXPECTED_PREDICTIONS.values()
    )
    with pytest.raises(ModelError, match="version 3 of m"):
        sentiment.score_texts(spark, data_dir, model_name="m", version="3")


def test_custom_classifier_receives_batches_without_nulls(spark, data_dir):
    def load_model():
        return lambda texts: (
            [text.upper() for text in texts],
            [1 / len(text) for text in texts],
        )

    add_rows(data_dir, review_texts=make_reviews(["a", None, "bb", "cccc", None, None]))
    scored_df = sentiment.score_texts(
        spark, data_dir, classifier=BatchClassifier(load_model, "own", 2)
    )
    expected = [
        ("A", 1.0),
        (None, None),
        ("BB", 0.5),
        ("CCCC", 0.25),
        (None, None),
        (None, None),
    ]
    assert sorted_rows(scored_df) == [
        (n, *prediction, "own") for n, prediction in enumerate(expected)
    ]


def test_responses_are_written_as_json(spark, data_dir, output_dir):
    request = (1, "api", at_minute(0), ["slow", None, "great"])
    add_rows(
        data_dir,
        score_requests=[request, request, request, (2, "API", at_minute(0), ["great"])],
        serving_endpoints=[("api", "m", "1")],
        model_weights=make_model_weights("m", "1", WEIGHTS),
    )
    sentiment.answer_requests(spark, data_dir, output_dir)
    files = Path(Workspace(spark, output_dir).snapshot("responses").location()).glob(
        "part-*"
    )
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    assert list(map(json.loads, lines)) == [
        {
            "request_id": 1,
            "status": "ok",
            "labels": ["NEGATIVE", None, "POSITIVE"],
            "scores": [0.731059, None, 0.880797],
        },
        {"request_id": 2, "status": "unknown_endpoint"},
    ]


def test_prediction_merge_is_idempotent_after_interruption(
    spark, hostile_dir, output_dir
):
    first_run_rows = collect_rows(
        sentiment.rescore_predictions(spark, hostile_dir, output_dir)
    )
    with stop_before_writing("merged_predictions"):
        sentiment.rescore_predictions(spark, hostile_dir, output_dir)
    assert_same_rows(
        sentiment.rescore_predictions(spark, hostile_dir, output_dir), first_run_rows
    )


def test_interrupted_or_invalid_registration_creates_no_version(spark, output_dir):
    versions_df = make_df(
        spark, [("m", v, at_minute(0), None) for v in ("9", "10")], "model_versions"
    )
    registry = ModelRegistry(Workspace(spark, output_dir), versions_df)

    def register(weights):
        candidate_df = make_df(
            spark, make_model_weights("m", "", weights), "model_weights"
        )
        return registry.register(candidate_df.drop("version"))

    with pytest.raises(ModelError, match="no finite score"):
        register({"great": float("nan")})
    with stop_before_writing("models/versions"):
        register({"abandoned": 1.0})
    assert registry.versions().count() == 2 and registry.weights().isEmpty()

    model_card = register(WEIGHTS).first()
    assert (model_card.version, model_card.n_tokens, model_card.inputs) == (
        "11",
        4,
        list(SAMPLE_TEXTS),
    )
    assert_same_rows(registry.weights(), make_model_weights("m", "11", WEIGHTS))


def test_registered_versions_are_available_for_scoring(spark, data_dir, output_dir):
    add_rows(
        data_dir,
        review_texts=make_reviews(["easy"]),
        model_weights=make_model_weights("m", "1", WEIGHTS),
        model_versions=[],
        serving_endpoints=[],
    )
    for version in ("1", "2"):
        register_model(spark, data_dir, output_dir)
        scored_df = sentiment.score_texts(spark, data_dir, output_dir, "m", version)
        assert collect_rows(scored_df.select(F.round("score", 6), "version")) == [
            (0.731059, version)
        ]
    assert collect_rows(
        sentiment.latest_model_version(spark, data_dir, output_dir)
    ) == [("m", "2", 2)]


def test_trained_model_predicts_holdout_labels(spark, data_dir, output_dir):
    rng = Random(0)
    labels = rng.choices(["POSITIVE", "NEGATIVE"], [2, 1], k=1000)
    tokens_by_label = {
        "POSITIVE": ["fine", "Bright", "kind"],
        "NEGATIVE": ["dull", "LATE", "rude"],
    }
    shared_tokens = ["the", "a", "desk", "fine", "dull"]
    texts = [
        " ".join(rng.choices(tokens_by_label[label] + shared_tokens, k=8))
        for label in labels
    ]
    texts[:16:5] = [None, "", "unheard of", "UNHEARD OF"]
    add_rows(
        data_dir,
        review_texts=make_reviews(texts, labels),
        model_versions=[
            (DEFAULT_MODEL, version, at_minute(0), None)
            for version in ("9", "10", "v99")
        ],
    )
    predictions_df = sentiment.train_sentiment_model(spark, data_dir, output_dir)
    predictions_by_id = {r.text_id: r for r in predictions_df.collect()}
    assert sorted(predictions_by_id) == list(range(5, 1000, 5))
    assert all(
        r.version == "11" and 0.5 <= r.score <= 1 for r in predictions_by_id.values()
    )
    assert predictions_by_id[10][1:] == predictions_by_id[15][1:]
    accuracy = np.mean([r.predicted == labels[n] for n, r in predictions_by_id.items()])
    assert accuracy > 0.9
    metrics_df = spark.read.parquet(f"{output_dir}/models/metrics/*")
    assert_same_rows(metrics_df, [(DEFAULT_MODEL, "11", 199, float(accuracy))])


def test_holdout_labels_do_not_leak_into_training(spark, data_dir):
    reviews = make_reviews(
        ["secret", None, "other"], ["NEGATIVE", "NEGATIVE", "negative"]
    )
    add_rows(data_dir, review_texts=reviews, model_versions=[])
    assert collect_rows(sentiment.train_sentiment_model(spark, data_dir)) == [
        (0, "POSITIVE", 0.5, "1")
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_calibration_minimizes_regularized_log_loss_over_individual_texts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = "SELECT * FROM review_sums WHERE z IS NOT NULL AND label IN ('POSITIVE', 'NEGATIVE')"
    texts_by_version = (
        run_sql(prepend_shared_views(query), data_dir)
        .to_pandas()
        .groupby(["model_name", "version"])
    )
    fits = sentiment.calibrate_sentiment_scores(spark, data_dir).collect()
    assert len(fits) == len(texts_by_version)
    for fit in fits:
        group = texts_by_version.get_group((fit.model_name, fit.version))
        z, sign = group.z.to_numpy(), np.where(group.label == "POSITIVE", 1, -1)

        def loss(slope, intercept):
            return np.logaddexp(0, -sign * (slope * z + intercept)).sum()

        offsets = (0, -1e-4, 1e-4)
        param_grid = [
            (fit.slope + a, fit.intercept + b) for a in offsets for b in offsets
        ]
        assert (
            min(param_grid, key=lambda params: loss(*params) + params[0] ** 2 / 2)
            == param_grid[0]
        )
        assert (fit.n_texts, fit.log_loss) == (
            len(z),
            pytest.approx(loss(*param_grid[0]) / len(z)),
        )


@pytest.mark.parametrize("labels", [[None, None], ["POSITIVE", "POSITIVE"]])
def test_calibration_and_auc_require_both_classes(spark, data_dir, labels):
    reviews = make_reviews(["great", "slow"], labels)
    add_rows(
        data_dir,
        review_texts=reviews,
        model_weights=make_model_weights("m", "1", WEIGHTS),
    )
    n_texts = labels.count("POSITIVE")
    assert collect_rows(sentiment.calibrate_sentiment_scores(spark, data_dir)) == [
        ("m", "1", n_texts, None, None, None)
    ]
    assert sentiment.evaluate_model_versions(spark, data_dir).first().auc is None


def test_rows_with_duplicate_keys_are_scored_independently(spark, either_route):
    rows = [("u1", "great"), ("u1", "bad"), ("u1", "bad"), ("u1", None), ("u1", None)]
    weights_df = make_df(
        spark, [("great", 1.0), ("bad", -2.0)], "token string, weight double"
    )
    texts_df = make_df(spark, rows, "user string, text string")
    label_counts_df = (
        score_text(texts_df, WeightsClassifier(weights_df, "1"), ["user"])
        .groupBy("label")
        .count()
    )
    assert dict(collect_rows(label_counts_df)) == {
        "POSITIVE": 1,
        "NEGATIVE": 2,
        None: 2,
    }
