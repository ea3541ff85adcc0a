"""Tests for promoting endpoints to newer model versions."""

from statmill.plans import sentiment
from tests.support import (
    add_rows,
    at_minute,
    collect_rows,
    sorted_rows,
    stop_before_writing,
)

# Versions with a positive weight classify "good" correctly. Version 11 of m is not registered.
WEIGHTS = {
    ("m", "9"): -1,
    ("m", "10"): 1,
    ("m", "010"): 1,
    ("m", "11"): 1,
    ("w", "1"): 1,
}
WEIGHTS |= {("w", "2"): -1}
REGISTERED_VERSIONS = [key for key in WEIGHTS if key != ("m", "11")] + [
    ("m", "12"),
    ("bare", "1"),
]
ENDPOINTS = [
    ("a", "m", "9"),
    ("b", "m", "010"),
    ("c", "m", "latest"),
    ("d", "w", "1"),
    ("e", "bare", "1"),
]


def write_input_tables(data_dir, reviews):
    add_rows(
        data_dir,
        model_weights=[
            (*key, "good", float(weight)) for key, weight in WEIGHTS.items()
        ],
        model_versions=[(*key, at_minute(0), None) for key in REGISTERED_VERSIONS],
        serving_endpoints=ENDPOINTS,
        review_texts=[
            (n, at_minute(0), text, label) for n, (text, label) in enumerate(reviews)
        ],
        score_requests=[(1, "a", at_minute(0), ["good"])],
    )


def test_promotion_is_idempotent_and_applies_to_scoring(
    spark, data_dir, output_dir, caplog
):
    def predict_labels():
        return collect_rows(
            sentiment.answer_requests(spark, data_dir, output_dir).select("labels")
        )

    write_input_tables(
        data_dir,
        [("Good", "POSITIVE"), ("", "NEGATIVE"), ("good", None), (None, "NEGATIVE")],
    )
    with stop_before_writing("serving_endpoints"):
        sentiment.promote_model_versions(spark, data_dir, output_dir)
    assert predict_labels() == [(["NEGATIVE"],)]
    assert sorted_rows(
        sentiment.promote_model_versions(spark, data_dir, output_dir)
    ) == [
        ("a", "9", "010", "010", "promoted", 0.0, 0.5),
        ("b", "010", "010", "010", "current", 0.5, 0.5),
        ("c", "latest", "010", "010", "promoted", None, 0.5),
        ("d", "1", "2", "1", "held", 0.5, 0.0),
        ("e", "1", None, "1", "not_ready", None, None),
    ]
    assert "held or not ready: 2" in caplog.text and predict_labels() == [
        (["POSITIVE"],)
    ]
    rerun_df = sentiment.promote_model_versions(spark, data_dir, output_dir)
    assert rerun_df.filter("action = 'promoted'").count() == 0


def test_promotion_is_not_blocked_without_labelled_texts(spark, data_dir):
    write_input_tables(data_dir, [])
    decisions_df = sentiment.promote_model_versions(spark, data_dir).filter(
        "endpoint = 'd'"
    )
    assert collect_rows(decisions_df) == [("d", "1", "2", "2", "promoted", None, None)]
