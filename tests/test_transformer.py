"""Tests for splitting texts into token windows for transformer inference, using fake models."""

import json
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from statmill.errors import ModelError
from statmill.models.transformer import build_transformer_classifier
from statmill.plans.sentiment import score_with_transformer
from tests.onnx_export import write_export
from tests.support import add_rows, at_minute, sorted_rows

VOCABULARY = {"[UNK]": 0, "[CLS]": 1, "[SEP]": 2, "good": 3, "bad": 4}


class CountingNetwork:
    """Fake ONNX session whose two logits are the 'bad' and 'good' token counts in each window."""

    def __init__(self):
        self.windows = []

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, _, feeds):
        windows = [
            ids[mask == 1]
            for ids, mask in zip(feeds["input_ids"], feeds["attention_mask"])
        ]
        self.windows += [window.tolist() for window in windows]
        return [
            np.array([[(window == 4).sum(), (window == 3).sum()] for window in windows])
        ]


@pytest.fixture
def network(monkeypatch):
    network = CountingNetwork()
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: network)
    return network


@pytest.fixture
def predict(tmp_path, network):
    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "NEGATIVE", 1: "POSITIVE"}})
    )
    (tmp_path / "model.onnx").write_bytes(b"")
    return build_transformer_classifier(
        tmp_path, window_tokens=5, windows_per_call=2
    ).load()


def test_labels_and_scores_match_softmax(predict):
    labels, scores = predict(["bad bad so", "good", ""])
    assert labels.tolist()[:2] == ["NEGATIVE", "POSITIVE"]
    assert scores == pytest.approx([1 / (1 + np.exp(-2)), 1 / (1 + np.exp(-1)), 0.5])


def test_long_text_is_scored_without_truncation(predict, network):
    labels, scores = predict(["bad so so so so so good good"])
    assert sorted(network.windows) == [[1, 0, 0, 0, 2], [1, 3, 3, 2], [1, 4, 0, 0, 2]]
    assert labels.tolist() == ["POSITIVE"]
    assert scores == pytest.approx([1 / (1 + np.exp(-(2 * 4 - 1 * 5) / 14))])


def test_incomplete_export_raises_before_any_task_runs(spark, tmp_path):
    (tmp_path / "config.json").write_text("{}")
    with pytest.raises(ModelError, match="model.onnx"):
        score_with_transformer(spark, "unused", model_dir=str(tmp_path))


def test_exported_model_runs_on_executors_without_truncating_long_texts(
    spark, tmp_path
):
    write_export(str(tmp_path / "model"), {"good": 1.0, "bad": -1.0})
    texts = ["good " + "so " * 5000 + "bad " * 9, "Good, good, bad.", None]
    data_dir = add_rows(
        tmp_path, review_texts=[(n, at_minute(0), t, None) for n, t in enumerate(texts)]
    )
    scored_df = score_with_transformer(
        spark, data_dir, model_dir=str(tmp_path / "model")
    )
    long_row, short_row, null_row = sorted_rows(scored_df)
    assert long_row[1] == "NEGATIVE" and null_row[1:3] == (None, None)
    assert short_row[1:3] == ("POSITIVE", pytest.approx(1 / (1 + np.exp(-1))))
