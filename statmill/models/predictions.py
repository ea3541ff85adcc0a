"""Persist the predictions for a table of texts across model upgrades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.storage.workspace import Workspace

_SCHEMA = "text_id bigint, label string, score double, version string, old_label string, action string"


class PredictionStore:
    """Stores one prediction per text, along with the action taken by its last merge."""

    def __init__(self, workspace: Workspace):
        self._table = workspace.keyed("merged_predictions", _SCHEMA, ["text_id"])

    def adopt(self, predictions: DataFrame) -> None:
        """Initialise the table with `predictions` if it does not exist yet."""
        if not self._table.exists():
            null_merge_cols = {"old_label": F.lit(None), "action": F.lit(None)}
            self._table.replace(predictions.withColumns(null_merge_cols))

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, updates: DataFrame) -> None:
        """Upsert predictions by `text_id`, skipping rows already merged under the same version.

        The `action` is 'inserted' for a new text, 'relabelled' if the label changed, else
        'confirmed'.
        """
        stored = self.read().select(
            "text_id",
            F.col("label").alias("old_label"),
            F.col("version").alias("old_version"),
            F.col("action").isNotNull().alias("was_merged"),
        )
        already_merged = F.col("was_merged") & (
            F.col("old_version") == F.col("version")
        )
        action = (
            F.when(F.col("old_version").isNull(), "inserted")
            .when(F.col("old_label").eqNullSafe(F.col("label")), "confirmed")
            .otherwise("relabelled")
        )
        changes = updates.join(stored, "text_id", "left").filter(
            ~already_merged.eqNullSafe(True)
        )
        self._table.upsert(changes.withColumn("action", action))
