"""Registry of model versions and their weights."""

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.errors import ModelError
from statmill.functions.cells import is_finite
from statmill.functions.clock import utc_now
from statmill.functions.sentiment import (
    BIAS_TOKEN,
    prediction_confidence,
    label_of,
    extract_words,
)
from statmill.functions.versions import increment_version, version_number
from statmill.models.weights import MODEL_KEY
from statmill.notices import Tally
from statmill.operators.joins import lookup_join
from statmill.sources.tables import SCHEMAS
from statmill.storage.workspace import Workspace

# Used to smoke-test every model before registration, and stored as its input example.
SAMPLE_TEXTS = (
    "The new release is great and easy to use.",
    "It is slow and the export is broken.",
)

_MODEL_CARD_SCHEMA = "model_name string, version string, run_id string, n_tokens bigint, inputs array<string>"
_WEIGHT_SCHEMA = "model_name string, run_id string, token string, weight double"


def get_latest_versions(model_names: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each model's highest version ('latest' if it has none) and its version count.

    Covers every model in `model_names` or `versions`. Versions that are not all digits are ignored.
    """
    version_num = version_number(F.col("version"))
    return (
        versions.select(*MODEL_KEY)
        .unionByName(model_names.select("model_name"), allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            F.coalesce(F.max(version_num).cast("string"), F.lit("latest")).alias(
                "latest_version"
            ),
            F.count(version_num).alias("n_versions"),
        )
    )


class ModelRegistry:
    """Stores model versions and their artifacts in append-only tables.

    A registration writes its artifacts first and its registry rows last, all under one run id.
    Artifacts are visible only through a registry row with that id, so an interrupted run leaves no
    partial version. Only locally registered versions are stored. External versions (`given`) are
    re-read on each use, so a version number they have since claimed is never reassigned.
    """

    def __init__(self, workspace: Workspace, given: DataFrame | None = None):
        self._spark = workspace.spark
        self._given = given
        self._versions = workspace.log("models/versions", SCHEMAS["model_versions"])
        self._cards = workspace.log("models/cards", _MODEL_CARD_SCHEMA)
        self._weights = workspace.log("models/weights", _WEIGHT_SCHEMA)

    def exists(self) -> bool:
        return self._versions.exists()

    def versions(self) -> DataFrame:
        """Return one row per version, preferring local over external entries on conflict."""
        local = self._versions.read()
        if self._given is None:
            return local
        return local.unionByName(self._given.join(local, list(MODEL_KEY), "left_anti"))

    def weights(self) -> DataFrame:
        """Return the weights of locally registered versions, in the `model_weights` schema."""
        registered = self._versions.read().select(*MODEL_KEY, "run_id")
        weights = lookup_join(
            self._weights.read(), registered, ["model_name", "run_id"]
        )
        return weights.select(*MODEL_KEY, "token", "weight")

    def register(self, weights: DataFrame) -> DataFrame:
        """Smoke-test each model in `weights`, then register it under its next version number.

        `weights` has `model_name`, `token` and `weight`. Returns one model card per new version,
        with `model_name`, `version`, `run_id`, `n_tokens` and the example `inputs`.
        """
        run_id = F.lit(uuid.uuid4().hex)
        sample_predictions = F.col("trials")
        models = (
            weights.select("model_name", "token", "weight", F.lit(1).alias("is_weight"))
            .unionByName(self._numbers(), allowMissingColumns=True)
            .groupBy("model_name")
            .agg(
                F.count("is_weight").alias("n_tokens"),
                F.max("number").alias("greatest"),
                F.array(*map(_predict_sample, SAMPLE_TEXTS)).alias("trials"),
            )
            .filter("n_tokens > 0")
            .withColumns(
                {"version": increment_version(F.col("greatest")), "run_id": run_id}
            )
        )
        is_invalid = F.exists(
            sample_predictions, lambda prediction: ~is_finite(prediction["z"])
        )
        invalid_tally = Tally({"broken": (is_invalid, ["model_name"])})
        registered_tally = Tally(
            {"Registered model versions": (F.lit(True), [*MODEL_KEY, "trials"])}
        )
        observed = registered_tally.watch(invalid_tally.watch(models))
        cards = self._cards.append(
            observed.withColumn("inputs", F.lit(list(SAMPLE_TEXTS)))
        )
        n_invalid, examples = invalid_tally.found("broken")
        if n_invalid:
            raise ModelError(
                f"{', '.join(examples)} gives no finite score for a sample text"
            )
        self._weights.append(weights.withColumn("run_id", run_id))
        self._versions.append(cards.withColumn("registered_at", utc_now()))
        registered_tally.log(logging.INFO)
        return cards

    def overview(self, cards: DataFrame) -> DataFrame:
        """List all versions, flagging those in `cards` as new and each model's highest as latest."""
        new_cards = cards.select(
            "model_name", F.struct("version", "n_tokens").alias("card")
        )
        models = (
            self._numbers()
            .unionByName(new_cards, allowMissingColumns=True)
            .groupBy("model_name")
            .agg(F.max("number").alias("greatest"), F.max("card").alias("card"))
        )
        is_new = (
            F.col("version").eqNullSafe(F.col("card.version"))
            & F.col("card").isNotNull()
        )
        is_latest = version_number(F.col("version")) == F.col("greatest")
        return lookup_join(self.versions(), models, ["model_name"]).select(
            *MODEL_KEY,
            is_new.alias("is_new"),
            F.coalesce(is_latest, F.lit(False)).alias("is_latest"),
            F.when(is_new, F.col("card.n_tokens")).alias("n_tokens"),
        )

    def _numbers(self) -> DataFrame:
        """Return all version numbers in use, local or external."""
        local = self._versions.read()
        all_versions = local if self._given is None else local.unionByName(self._given)
        return all_versions.select(
            "model_name", version_number(F.col("version")).alias("number")
        )


def _predict_sample(text: str) -> Column:
    """Build an aggregate over a model's weights that returns its prediction for `text`."""
    tokens = F.array_append(extract_words(F.lit(text)), BIAS_TOKEN)
    term_count = F.size(tokens) - F.size(F.array_remove(tokens, F.col("token")))
    z = F.coalesce(
        F.sum(F.when(term_count > 0, term_count * F.col("weight"))), F.lit(0.0)
    )
    return F.struct(
        z.alias("z"),
        label_of(z).alias("label"),
        prediction_confidence(z).alias("score"),
    )
