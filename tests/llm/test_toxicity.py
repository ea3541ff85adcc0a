import random

import numpy as np
import pyarrow as pa
import pytest

from statmill.llm import toxicity
from statmill.llm.queries import toxicity_scores
from statmill.llm.toxicity import (
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity term occurs only in toxic text."""
    rng, rows, labels = random.Random(1), [], []
    for n in range(400):
        is_toxic = n % 4 == 0
        group = "Gay" if is_toxic else rng.choice(["women", "people", "neighbours"])
        remark = rng.choice(["idiots", "morons", "scum"]) if is_toxic else "welcome"
        rows.append((n, f"{group} folk are {remark}. {random_text(n, 12)}"))
        labels.append((n, int(is_toxic)))
    labels += [(0, 0), (1, None), (None, 1), (777, 1), (9001, 0), (9005, 0), (9005, 0)]
    return with_clashing_columns(
        make_corpus(spark, rows + edge_case_rows())
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_counterfactuals_prevent_false_positives_on_identity_terms(spark, biased):
    test_df = make_corpus(
        spark,
        [
            (1, "My gay friends are here"),
            (2, "My friends are here"),
            (3, "You IDIOTS!"),
        ],
    )
    models = (
        train_toxicity_model(*biased, counterfactual_weight=weight)
        for weight in (0.0, 1.0)
    )
    baseline, debiased = (
        dict(score_toxicity(test_df, model).collect()) for model in models
    )
    assert baseline[1] > 0.5 > baseline[2]
    assert (
        debiased[1] == pytest.approx(debiased[2], abs=0.02)
        and debiased[1] < 0.1 < 0.5 < debiased[3]
    )


def test_counterfactual_penalty_applies_when_identity_term_is_only_predictor(spark):
    rows = [(n, f"those {'gay ' * (n % 2)}people are here") for n in range(400)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    model = train_toxicity_model(
        make_corpus(spark, rows), labels, counterfactual_weight=100
    )
    test_df = make_corpus(spark, [(1, "my gay friends"), (2, "my friends")])
    scores = dict(score_toxicity(test_df, model).collect())
    assert scores[1] == pytest.approx(scores[2], abs=0.05)


def fit_dense_reference(texts, labels, counterfactual_weight):
    """Minimize the model's objective over all features at once and return the training scores."""
    variants = zip(
        *(generate_counterfactuals(text, toxicity.IDENTITY_TERMS) for text in texts)
    )
    sparse_features = [
        toxicity._extract_features(pa.array(batch)) for batch in (texts, *variants)
    ]
    feature_ids = np.unique(
        np.concatenate([features for _, features, _ in sparse_features])
    )
    x = np.zeros((3, len(texts), len(feature_ids)))
    for matrix, (rows, features, values) in zip(x, sparse_features):
        matrix[rows, np.searchsorted(feature_ids, features)] = values
    n_toxic = labels @ (x[0] > 0)
    n_total = (x[0] > 0).sum(axis=0)
    prior = (n_toxic.sum() + 1) / (n_total.sum() + 2)
    log_odds_ratios = np.log(
        (n_toxic + prior) / (n_total - n_toxic + 1 - prior) * (1 - prior) / prior
    )
    x = (x * log_odds_ratios)[:, :, n_toxic > prior * n_total]
    deltas = np.vstack(x[1:] - x[0])
    penalty = 2 * counterfactual_weight * deltas.T @ deltas + 0.1 * np.eye(x.shape[2])
    step_size = 1 / (
        (np.linalg.norm(x[0], 2) ** 2 + len(texts)) / 4 + np.linalg.norm(penalty, 2)
    )
    weights, intercept = np.zeros(x.shape[2]), 0.0
    for _ in range(50_000):
        errors = 1 / (1 + np.exp(-x[0] @ weights - intercept)) - labels
        weights = np.maximum(
            weights - step_size * (errors @ x[0] + penalty @ weights + 0.5), 0
        )
        intercept -= step_size * errors.sum()
    return errors + labels


def test_incremental_feature_selection_matches_dense_reference(spark):
    rng = random.Random(2)
    labels = np.arange(90) % 3 // 2
    words = ["women", "gay", *(f"w{n}" for n in range(20))]
    texts = [
        " ".join(rng.sample(words, 5) + [f"bad{rng.randrange(9)}"] * y) for y in labels
    ]
    documents = make_corpus(spark, list(enumerate(texts)))
    labels_df = spark.createDataFrame(list(enumerate(labels.tolist())), LABELS_SCHEMA)
    model = train_toxicity_model(documents, labels_df, features_per_round=8)
    scores = [
        row.score
        for row in score_toxicity(documents, model).orderBy("doc_id").collect()
    ]
    assert len(model.features) > 8
    assert scores == pytest.approx(fit_dense_reference(texts, labels, 1.0), abs=0.005)


def test_exceeding_max_values_downsamples_examples_and_keeps_features(spark, caplog):
    rows = [(n, "you idiots" if n % 2 else "you are welcome") for n in range(200)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    model = train_toxicity_model(make_corpus(spark, rows), labels, max_values=150)
    assert "only 100 examples" in caplog.text and len(model.features) == 2


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, biased):
    documents, labels = biased
    model = train_toxicity_model(documents, labels, max_examples=300)
    scores = score_toxicity(documents, model).collect()
    assert len(scores) == documents.count() and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert collect_sorted(documents.subtract(filtered_df), "doc_id") == collect_sorted(
        documents.filter("doc_id % 4 = 0 AND doc_id < 400"), "doc_id"
    )


def test_scoring_does_not_truncate_long_text(spark, biased):
    documents = make_corpus(
        spark, [(1, random_text(1, 30_000)), (2, random_text(1, 30_000) + " scum")]
    )
    scores = dict(score_toxicity(documents, train_toxicity_model(*biased)).collect())
    assert scores[2] > scores[1]


def test_model_trained_without_labels_drops_no_rows(spark):
    model = train_toxicity_model(
        make_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
    assert drop_toxic(make_corpus(spark, [(1, "scum"), (2, None)]), model).count() == 2


def test_counterfactuals_change_only_whole_identity_words():
    assert generate_counterfactuals("Women mention women.", ["women", "men"]) == [
        "men mention men.",
        "people mention people.",
    ]


def test_held_out_accuracy(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.95 * len(held_out)
    true_positives = sum(row.predicted for row in held_out if row.toxic)
    assert true_positives >= 0.6 * sum(row.toxic for row in held_out)
