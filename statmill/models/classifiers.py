"""Classify a text column using stored weights or a user-supplied model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.functions.sentiment import prediction_confidence, label_of
from statmill.models.weights import compute_logits_per_row, get_version_weights

Predictor = Callable[[list[str]], tuple[Sequence[str], Sequence[float]]]


class Classifier(Protocol):
    version: str

    def classify(self, texts: DataFrame) -> DataFrame:
        """Replace each row's `text` with `label` and `score`, both null for a null text."""


@dataclass(frozen=True)
class WeightsClassifier:
    """One version of a token-weight model. It runs without Python workers."""

    weights: DataFrame
    version: str

    @classmethod
    def load(
        cls, all_weights: DataFrame, model_name: str, version: str
    ) -> "WeightsClassifier":
        return cls(get_version_weights(all_weights, model_name, version), version)

    def classify(self, texts: DataFrame) -> DataFrame:
        z = F.col("z")
        prediction_cols = {"label": label_of(z), "score": prediction_confidence(z)}
        return (
            compute_logits_per_row(texts, self.weights)
            .withColumns(prediction_cols)
            .drop("z")
        )


@dataclass(frozen=True)
class BatchClassifier:
    """A user-supplied model for batch inference, loaded once per Python worker.

    `load` runs on the executors and returns a function from texts to their labels and scores.
    Nulls are never passed to that function.
    """

    load: Callable[[], Predictor]
    version: str
    batch_size: int = 256

    def classify(self, texts: DataFrame) -> DataFrame:
        predict = predict_batch_udf(
            self._load_null_safe,
            return_type=StructType.fromDDL("label string, score double"),
            batch_size=self.batch_size,
        )
        predicted = texts.withColumn("_prediction", predict(F.col("text")))
        return predicted.select("*", "_prediction.*").drop("text", "_prediction")

    def _load_null_safe(self) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
        predictor = self.load()

        def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
            not_null = np.array([text is not None for text in texts])
            labels = np.full(len(texts), None)
            scores = np.full(len(texts), np.nan)
            if not_null.any():
                labels[not_null], scores[not_null] = predictor(texts[not_null].tolist())
            return {"label": labels, "score": scores}

        return predict


def score_text(
    df: DataFrame,
    classifier: Classifier,
    key_cols: Sequence[str],
    text_col: str = "text",
) -> DataFrame:
    """Return one prediction per row: `key_cols`, `label`, `score` and the model's `version`."""
    texts = df.select(*key_cols, F.col(text_col).alias("text"))
    return classifier.classify(texts).withColumn("version", F.lit(classifier.version))
