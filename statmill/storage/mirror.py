"""Local mirror of the source directories."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.notices import Tally, log, log_row_count
from statmill.operators.mirroring import (
    FILE_KEY,
    compare_files,
    new_files,
    with_checksums,
    with_url,
)
from statmill.sources.fetching import DEFAULT_USER_AGENT
from statmill.sources.transports import CACHE_VALIDATORS, Transport
from statmill.storage.bodies import BodyStore
from statmill.storage.scratch import materialize
from statmill.storage.workspace import Workspace

MIRROR_FOLDER = "landing/series"


def materialize_listings(listings_df: DataFrame) -> DataFrame:
    """Materialize listings so index pages are parsed once, and log directories a sync will skip."""
    skip_message = "Directories skipped because their index failed or lists no files"
    skipped_tally = Tally(
        {skip_message: (F.col("state") != "ready", ["dir_url", "state"])}
    )
    materialized_df = materialize(skipped_tally.watch(listings_df))
    skipped_tally.log()
    return materialized_df


class Mirror:
    """Landed files keyed by directory and name. An uninitialized mirror reads as empty.

    Syncs are incremental and write only additions and deletions. Downloads go directly into the
    mirror and are visible once committed, so each body is written once and survives a restart.
    Sizes and checksums are stored, so planning a sync never reads file contents.
    """

    def __init__(self, workspace: Workspace):
        self._store = BodyStore(workspace, MIRROR_FOLDER, FILE_KEY)

    def exists(self) -> bool:
        return self._store.exists()

    def adopt(self, landed_df: DataFrame) -> None:
        """Bootstrap the mirror from files landed elsewhere, unless it already exists."""
        if not self.exists():
            self._store.put(with_checksums(landed_df))

    def files(self) -> DataFrame:
        return self._store.read().drop("pack", *CACHE_VALIDATORS)

    def files_named(self, keys_df: DataFrame) -> DataFrame:
        """Look up `files` by directory and name without scanning all file contents."""
        return self._store.read_keys(keys_df).drop("pack", *CACHE_VALIDATORS)

    def sync(
        self,
        listings_df: DataFrame,
        transport: Transport,
        user_agent: str = DEFAULT_USER_AGENT,
    ) -> DataFrame:
        """Download listed files missing from the mirror and delete those no longer listed.

        Only names are compared; use `refresh` to detect content changes. Failed downloads are
        logged and retried on the next sync. Returns each file's `action`, its `sha256` after the
        sync, and its `n_bytes`, which is also reported for deleted files.
        """
        return self.follow(materialize_listings(listings_df), transport, user_agent)

    def follow(
        self, listings_df: DataFrame, transport: Transport, user_agent: str
    ) -> DataFrame:
        """Like `sync`, but take the output of `materialize_listings` so the caller can reuse it."""
        status = F.col("standing")
        change_tally = Tally(
            {"new": (status == "new", FILE_KEY), "stale": (status == "stale", FILE_KEY)}
        )
        landed_df = self._store.read().select(*FILE_KEY, "n_bytes", "sha256", "pack")
        diff_df = materialize(change_tally.watch(compare_files(listings_df, landed_df)))
        n_new = change_tally.count("new")
        n_stale = change_tally.count("stale")
        log.info("Files to download: %d, to delete: %d", n_new, n_stale)

        result_df = diff_df.filter(status != "new").select(
            *FILE_KEY,
            F.when(status == "stale", "deleted").otherwise(status).alias("action"),
            F.when(status != "stale", F.col("sha256")).alias("sha256"),
            "n_bytes",
        )
        if n_stale:
            self._store.remove(diff_df.filter(status == "stale"))
        if not n_new:
            return result_df
        downloads_df = self._store.download(new_files(diff_df), transport, user_agent)
        action = (
            F.when(F.col("error").isNotNull(), "failed")
            .otherwise("added")
            .alias("action")
        )
        return result_df.unionByName(
            downloads_df.select(*FILE_KEY, action, "sha256", "n_bytes")
        )

    def compact(
        self, min_dead_share: float = 0.0, min_pack_bytes: int = 0
    ) -> list[str]:
        """Rewrite only the Parquet files that contain data from deleted or replaced files.

        Returns unreferenced files and folders without deleting them. They can be expired once no
        running job reads them. See `BodyStore.compact` for the options.
        """
        self._store.compact(min_dead_share, min_pack_bytes)
        return self._store.expirable_paths()

    def refresh(
        self, transport: Transport, user_agent: str = DEFAULT_USER_AGENT
    ) -> DataFrame:
        """Refetch every landed file and replace those whose content has changed.

        A response is used only if it succeeded and is newer than the landed file. Servers that
        provide cache validators do not resend unchanged bodies, and an interrupted refresh resumes
        where it stopped. Returns each file's `action` and its resulting `landed_at` and `sha256`.
        """
        responses_df = self._store.renew(
            with_url(self.files().select(*FILE_KEY)), transport, user_agent
        )
        is_changed = F.col("has_body")
        updated_df = responses_df.filter(is_changed).select(*FILE_KEY)
        log_row_count(updated_df, "Files changed at the source", logging.INFO)
        is_usable = F.col("error").isNull() & (
            F.col("landed_at") > F.col("known_since")
        )
        action = (
            F.when(is_changed, "updated")
            .when(is_usable, "unchanged")
            .otherwise("unverified")
        )
        return responses_df.select(
            *FILE_KEY,
            action.alias("action"),
            F.coalesce(F.when(is_changed, F.col("landed_at")), "known_since").alias(
                "landed_at"
            ),
            F.coalesce(F.when(is_changed, F.col("sha256")), "known_sha256").alias(
                "sha256"
            ),
        )
