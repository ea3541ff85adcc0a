"""Keyed store for downloaded bodies, where the cost of a write scales with the data it changes.

Bodies are stored in packs: immutable Parquet files under `packs/`. A small manifest (`ledger`)
lists the active packs and the tombstones for their deleted rows. Compaction rewrites only packs
with tombstones. Downloads of new keys need no manifest entry: their folder name includes the
manifest version they extend, and the next commit adds them to the manifest.
"""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from statmill import settings
from statmill.notices import Tally, log
from statmill.operators.joins import broadcast_if_small
from statmill.sources.fetching import fetch_to_parquet
from statmill.sources.tables import empty_table, single_column_table
from statmill.sources.transports import CACHE_VALIDATORS, Transport
from statmill.storage.filesystem import Folder, OwnedFolder
from statmill.storage.scratch import materialize
from statmill.storage.workspace import Workspace

_BODY_COLUMNS = ("landed_at", "n_bytes", "sha256", "content", *CACHE_VALIDATORS)
# Packs also contain responses with no new body. `known_*` describe the previously stored body.
_RESPONSE_SCHEMA = (
    "landed_at timestamp_ntz, n_bytes bigint, sha256 string, content binary, etag string, "
    "last_modified string, has_body boolean, status int, error string, known_pack string, "
    "known_since timestamp_ntz, known_bytes bigint, known_sha256 string"
)
_ADDED = "added"
_RENEWED = "renewed"
_COMPACTED = "compacted"
_FOLDER_NAME_PATTERN = re.compile(
    rf"\d{{10}}-({_ADDED}|{_RENEWED}|{_COMPACTED})-[0-9a-f]{{32}}"
)
_SUCCESS_MARKER = "_SUCCESS"
_ROW_OVERHEAD_BYTES = 64


class _State(NamedTuple):
    """Active packs and tombstones. Paths are relative to `packs/`, so the store is relocatable."""

    in_use: set[str]
    with_dead_rows: set[str]
    dead_rows: DataFrame
    dead_rows_fit: bool

    def within(self, packs: set[str]) -> "_State":
        return self._replace(in_use=packs, with_dead_rows=packs & self.with_dead_rows)


class BodyStore:
    """Single-writer store with at most one body per key. An uninitialized store reads as empty.

    Only pack names are collected to the driver, where Spark needs them anyway to plan a scan.
    """

    def __init__(self, workspace: Workspace, name: str, keys: Sequence[str]):
        self._spark = workspace.spark
        self._keys = list(keys)
        self._key_schema = ", ".join(f"{key} string" for key in keys)
        self._packs = Folder(self._spark, workspace.path(f"{name}/packs"))
        self._entry = f"pack string, is_dead boolean, {self._key_schema}"
        self._ledger = workspace.snapshot(f"{name}/ledger", self._entry)
        self._last_answers = workspace.snapshot(f"{name}/answers")

    def exists(self) -> bool:
        return self._ledger.exists() or bool(self._unlisted(_ADDED))

    def read(self) -> DataFrame:
        """Return each key's landed_at, n_bytes, sha256, content, cache validators and `pack`."""
        return self._live(self._state())

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the `read` rows for `keys`, loading bodies only from packs with a matching key."""
        state = self._state()
        lookup_keys_df = broadcast_if_small(keys.select(*self._keys))
        packs = _collect_pack_names(
            self._live(state).join(lookup_keys_df, self._keys, "left_semi")
        )
        return self._live(state.within(packs)).join(
            lookup_keys_df, self._keys, "left_semi"
        )

    def put(self, bodies_df: DataFrame) -> None:
        """Insert bodies atomically. Their keys must not already be stored."""
        self._write(bodies_df, _ADDED)

    def download(
        self, requests_df: DataFrame, transport: Transport, user_agent: str
    ) -> DataFrame:
        """Fetch the `url` of keys not yet stored. Each download is visible once it is committed.

        Returns each key's n_bytes and sha256, or its `error`. If every download fails, the output
        folder is deleted.
        """
        folder = self._new_folder(_ADDED)
        fetch_to_parquet(requests_df, folder, transport, user_agent)
        has_error = F.col("error").isNotNull()
        failure_tally = Tally({"Failed downloads": (has_error, [*self._keys, "error"])})
        success_tally = Tally({"landed": (~has_error, [])})
        responses_df = self._answers([folder.name]).select(
            *self._keys, "n_bytes", "sha256", "error"
        )
        responses_df = materialize(
            success_tally.watch(failure_tally.watch(responses_df))
        )
        failure_tally.log()
        if not success_tally.count("landed"):
            folder.discard()
        return responses_df

    def renew(
        self, requests_df: DataFrame, transport: Transport, user_agent: str
    ) -> DataFrame:
        """Fetch each key's `url`, using a conditional request if a body is already stored.

        A response replaces a body only if it is newer and its content differs. Replacements are
        committed atomically at the end, and an interrupted run resumes from its saved responses.
        Returns, per key, the response's landed_at, status, error, n_bytes and sha256, whether it
        was stored (`has_body`), and the previous body's `known_since` and `known_sha256`.
        """
        state = self._state()
        response_folders = self._unlisted(_RENEWED)
        if state.in_use:
            requests_df = requests_df.join(self._known(state), self._keys, "left")
        if response_folders:
            log.info("Going on from the answers of a run that was stopped")
            requests_df = requests_df.join(
                self._answers(response_folders), self._keys, "left_anti"
            )
        folder = self._new_folder(_RENEWED)
        fetch_to_parquet(requests_df, folder, transport, user_agent)
        response_folders.add(folder.name)

        responses_df = self._answers(response_folders).drop("content")
        is_ok = F.col("error").isNull()
        metadata_columns = {
            "n_bytes": F.when(is_ok, F.coalesce("n_bytes", "known_bytes")),
            "sha256": F.when(is_ok, F.coalesce("sha256", "known_sha256")),
        }
        observation = Observation()
        pack = F.when(F.col("has_body"), F.col("pack"))
        observed_df = responses_df.withColumns(metadata_columns).observe(
            observation, F.collect_set(pack).alias("packs")
        )
        result_df = self._last_answers.replace(
            observed_df.drop("pack", "pack_bytes", "known_bytes")
        )
        replaced_df = result_df.filter("has_body AND known_pack IS NOT NULL")
        replaced_df = replaced_df.select(*self._keys, F.col("known_pack").alias("pack"))
        in_use = state.in_use | set(observation.get.get("packs", ()))
        self._commit(in_use, state.dead_rows.unionByName(replaced_df))
        return result_df.drop("known_pack")

    def remove(self, df: DataFrame) -> None:
        """Soft-delete `read` rows by key and `pack`. Their data stays on disk until `compact`."""
        state = self._state()
        self._commit(
            state.in_use, state.dead_rows.unionByName(df.select(*self._keys, "pack"))
        )

    def compact(self, min_dead_share: float = 0.0, min_pack_bytes: int = 0) -> None:
        """Rewrite only the packs that contain deleted rows. Writes nothing if no pack qualifies.

        `min_dead_share` skips packs where deleted rows are less than that fraction of body bytes.
        `min_pack_bytes` also merges packs below that size, as downloads produce many small files.
        """
        state = self._state()
        packs_to_compact = self._wasteful(state, min_dead_share) | self._small(
            state, min_pack_bytes
        )
        if not packs_to_compact:
            return
        in_use = self._without(state.in_use, packs_to_compact)
        live_df = self._live(state.within(packs_to_compact))
        if not live_df.select(*self._keys).isEmpty():
            compacted_df = live_df.hint("rebalance") if min_pack_bytes else live_df
            in_use.add(self._write(compacted_df, _COMPACTED))
        obsolete_packs_df = single_column_table(self._spark, "pack", packs_to_compact)
        self._commit(
            in_use, state.dead_rows.join(obsolete_packs_df, "pack", "left_anti")
        )
        log.info("Packs rewritten: %d", len(packs_to_compact))

    def expirable_paths(self) -> list[str]:
        """Return unreferenced files and folders, which can be expired once no job reads them."""
        in_use = self._state().in_use | self._unlisted(_RENEWED)
        partly_used_folders = {_get_pack_folder(pack) for pack in in_use if "/" in pack}
        folders = set(filter(_FOLDER_NAME_PATTERN.fullmatch, self._packs.names()))
        unreferenced = (
            folders - partly_used_folders | self._packs_in(partly_used_folders)
        ) - in_use
        obsolete_snapshots = [
            *self._ledger.obsolete_paths(),
            *self._last_answers.obsolete_paths(),
        ]
        return sorted([*map(self._packs.child, unreferenced), *obsolete_snapshots])

    def _state(self) -> _State:
        in_use = self._unlisted(_ADDED)
        metrics = {}
        is_dead = F.col("is_dead")
        manifest_df = empty_table(self._spark, self._entry)
        if self._ledger.exists():
            manifest_df = self._ledger.read()
            observation = Observation()
            row_bytes = (
                F.octet_length(F.concat_ws("", "pack", *self._keys))
                + _ROW_OVERHEAD_BYTES
            )
            manifest_df.observe(
                observation,
                F.collect_set(F.when(~is_dead, F.col("pack"))).alias("in_use"),
                F.collect_set(F.when(is_dead, F.col("pack"))).alias("with_dead_rows"),
                F.sum(F.when(is_dead, row_bytes)).alias("n_bytes"),
            ).write.format("noop").mode("overwrite").save()
            metrics = observation.get
        return _State(
            in_use | set(metrics.get("in_use", ())),
            set(metrics.get("with_dead_rows", ())),
            manifest_df.filter(is_dead).select(*self._keys, "pack"),
            (metrics.get("n_bytes") or 0) <= settings.max_broadcast_bytes(self._spark),
        )

    def _commit(self, in_use: Collection[str], deleted_df: DataFrame) -> None:
        active_df = single_column_table(self._spark, "pack", in_use).withColumn(
            "is_dead", F.lit(False)
        )
        tombstones_df = deleted_df.withColumn("is_dead", F.lit(True))
        self._ledger.replace(
            active_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def _live(self, state: _State) -> DataFrame:
        """Return live rows. Only packs with tombstones are joined, so the rest avoid a shuffle."""
        unaffected_df = self._bodies(self._without(state.in_use, state.with_dead_rows))
        if not state.with_dead_rows:
            return unaffected_df
        tombstones_df = (
            F.broadcast(state.dead_rows) if state.dead_rows_fit else state.dead_rows
        )
        affected_df = self._bodies(state.with_dead_rows)
        return unaffected_df.unionByName(
            affected_df.join(tombstones_df, tombstones_df.columns, "left_anti")
        )

    def _known(self, state: _State) -> DataFrame:
        """Return the metadata of each stored body, for use in conditional requests.

        A server may issue new cache validators for unchanged content, so those from the latest
        response take precedence.
        """
        stored_df = self._live(state).withColumn(
            "validators", F.struct(*CACHE_VALIDATORS)
        )
        if self._last_answers.exists():
            join_keys = [*self._keys, "sha256"]
            latest_df = self._last_answers.read().select(
                *join_keys, F.struct(*CACHE_VALIDATORS).alias("latest")
            )
            stored_df = stored_df.join(latest_df, join_keys, "left")
            stored_df = stored_df.withColumn(
                "validators", F.coalesce("latest", "validators")
            )
        return stored_df.select(
            *self._keys,
            F.col("pack").alias("known_pack"),
            F.col("landed_at").alias("known_since"),
            F.col("n_bytes").alias("known_bytes"),
            F.col("sha256").alias("known_sha256"),
            *(
                F.col("validators")[name].alias(f"known_{name}")
                for name in CACHE_VALIDATORS
            ),
        )

    def _wasteful(self, state: _State, min_dead_share: float) -> set[str]:
        if not min_dead_share:
            return state.with_dead_rows
        tombstones_df = state.dead_rows.withColumn("is_dead", F.lit(True))
        flagged_df = self._bodies(state.with_dead_rows).join(
            tombstones_df, state.dead_rows.columns, "left"
        )
        dead_bytes = F.sum(F.when(F.col("is_dead"), F.col("n_bytes")))
        needs_compaction = dead_bytes >= min_dead_share * F.sum("n_bytes")
        return _collect_pack_names(
            flagged_df.groupBy("pack")
            .agg(needs_compaction.alias("chosen"))
            .filter("chosen")
        )

    def _small(self, state: _State, min_pack_bytes: int) -> set[str]:
        """Return the small packs to merge.

        Returns an empty set if there is only one, or all come from the same compaction, since
        merging would not reduce them further.
        """
        if not min_pack_bytes:
            return set()
        small_packs = _collect_pack_names(
            self._answers(state.in_use).filter(F.col("pack_bytes") < min_pack_bytes)
        )
        folders = set(map(_get_pack_folder, small_packs))
        is_compacted = len(small_packs) < 2 or (
            len(folders) == 1 and _COMPACTED in min(folders)
        )
        return set() if is_compacted else small_packs

    def _answers(self, paths: Collection[str]) -> DataFrame:
        schema = f"{self._key_schema}, {_RESPONSE_SCHEMA}"
        if not paths:
            return empty_table(self._spark, f"{schema}, pack string, pack_bytes bigint")
        df = self._spark.read.schema(schema).parquet(
            *map(self._packs.child, sorted(paths))
        )
        pack = F.substring_index("_metadata.file_path", "/", -2)
        return df.withColumns(
            {"pack": pack, "pack_bytes": F.col("_metadata.file_size")}
        )

    def _bodies(self, paths: Collection[str]) -> DataFrame:
        return (
            self._answers(paths)
            .filter("has_body")
            .select(*self._keys, *_BODY_COLUMNS, "pack")
        )

    def _write(self, bodies_df: DataFrame, kind: str) -> str:
        folder = self._new_folder(kind)
        columns = [
            name for name in (*self._keys, *_BODY_COLUMNS) if name in bodies_df.columns
        ]
        output_df = bodies_df.select(*columns, F.lit(True).alias("has_body"))
        output_df.write.format("parquet").mode("append").save(folder.path)
        folder.touch(_SUCCESS_MARKER)
        return folder.name

    def _new_folder(self, kind: str) -> OwnedFolder:
        return OwnedFolder(
            self._spark, self._packs.path, f"{self._ledger.version():010d}-{kind}"
        )

    def _unlisted(self, kind: str) -> set[str]:
        """Return folders of `kind` created since the last manifest that have a success marker."""
        prefix = f"{self._ledger.version():010d}-{kind}-"
        candidates = (name for name in self._packs.names() if name.startswith(prefix))
        return {
            name
            for name in candidates
            if self._packs.contains(f"{name}/{_SUCCESS_MARKER}")
        }

    def _without(self, paths: set[str], packs: set[str]) -> set[str]:
        """Exclude `packs` from `paths`, expanding their parent folders into the remaining packs."""
        folders_to_expand = paths & set(map(_get_pack_folder, packs))
        return (paths - folders_to_expand | self._packs_in(folders_to_expand)) - packs

    def _packs_in(self, folders: Collection[str]) -> set[str]:
        files = self._answers(folders).inputFiles() if folders else ()
        return {"/".join(file.split("/")[-2:]) for file in files}


def _get_pack_folder(pack: str) -> str:
    return pack.partition("/")[0]


def _collect_pack_names(df: DataFrame) -> set[str]:
    return set(df.select("pack").distinct().toArrow()["pack"].to_pylist())
