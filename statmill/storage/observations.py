"""The current value of every observation: the archive with later releases applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.operators.joins import as_shuffle_hash_build_side
from statmill.operators.reports import OBSERVATION_COLUMNS, OBSERVATION_KEY
from statmill.operators.revisions import (
    RELEASE_ORDER,
    deduplicate_archive,
    get_latest_revisions,
)
from statmill.storage.scratch import staged
from statmill.storage.workspace import Workspace

_SCHEMA = (
    "series_id string, year string, period string, value double, revision_id bigint, "
    "released_at timestamp_ntz, in_archive boolean, archive_value double"
)


class ObservationStore:
    """Table with one row per observation, storing both its current and archive values."""

    def __init__(self, workspace: Workspace):
        self._table = workspace.keyed("observations", _SCHEMA, OBSERVATION_KEY)

    def adopt(self, cleaned_df: DataFrame) -> None:
        """Load the cleaned archive rows. Subsequent calls write only the keys that have changed.

        Revised observations keep their revised value. Keys removed from the archive are deleted
        unless they have a revision.
        """
        archive_df = deduplicate_archive(cleaned_df).withColumn(
            "in_archive", F.lit(True)
        )
        if not self._table.exists():
            null_revision = {name: F.lit(None) for name in RELEASE_ORDER}
            self._table.replace(
                archive_df.withColumns(
                    {"archive_value": F.col("value"), **null_revision}
                )
            )
            return
        stored_df = self._table.read().select(
            *OBSERVATION_KEY,
            *RELEASE_ORDER,
            F.col("value").alias("stored_value"),
            F.when(F.col("in_archive"), F.struct("archive_value")).alias("known"),
        )
        joined_df = archive_df.join(stored_df, list(OBSERVATION_KEY), "full")
        joined_df = joined_df.withColumn("archive_value", F.col("value"))
        archive_state = F.when(F.col("in_archive"), F.struct("archive_value"))
        is_revised = F.col("revision_id").isNotNull()
        changes_df = joined_df.filter(~archive_state.eqNullSafe(F.col("known"))).fillna(
            False, ["in_archive"]
        )
        current_value = F.when(is_revised, F.col("stored_value")).otherwise(
            F.col("value")
        )
        with staged(
            changes_df.withColumn("value", current_value), cleaned_df.sparkSession
        ) as staged_df:
            if not staged_df.isEmpty():
                should_keep = F.col("in_archive") | is_revised
                self._table.upsert(
                    staged_df.filter(should_keep),
                    deleted=staged_df.filter(~should_keep),
                )

    def apply(self, revisions_df: DataFrame) -> None:
        """Upsert each observation's latest revision, unless it or a newer one is already stored."""
        release_order = F.struct(*RELEASE_ORDER)
        stored_df = self._table.read_for(revisions_df).select(
            *OBSERVATION_KEY,
            "in_archive",
            "archive_value",
            release_order.alias("applied"),
        )
        is_newer = F.col("applied").isNull() | (release_order > F.col("applied"))
        latest_df = as_shuffle_hash_build_side(
            get_latest_revisions(revisions_df), OBSERVATION_KEY, revisions_df.count()
        )
        joined_df = latest_df.join(stored_df, list(OBSERVATION_KEY), "left")
        self._table.upsert(joined_df.filter(is_newer).fillna(False, ["in_archive"]))

    def read(self) -> DataFrame:
        """Return observations with their latest `revision_id` and `action` versus the archive."""
        action = (
            F.when(~F.col("in_archive"), "inserted")
            .when(F.col("value").eqNullSafe(F.col("archive_value")), "unchanged")
            .otherwise("updated")
        )
        stored_df = self._table.read()
        return stored_df.select(
            *OBSERVATION_COLUMNS, "revision_id", action.alias("action")
        )
