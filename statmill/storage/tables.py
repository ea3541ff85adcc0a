"""Versioned tables with atomic writes and snapshot isolation for readers.

Each write goes to a new numbered folder and is committed once its `_SUCCESS` marker exists. An
interrupted job therefore leaves the previous version readable, and an existing DataFrame stays
pinned to the version it was read from. Each table supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.errors import LoadError
from statmill.operators.joins import (
    fits_broadcast,
    null_safe_join,
    bloom_prefilter,
    anti_join_keys,
)
from statmill.sources.tables import empty_table
from statmill.storage.filesystem import Folder

_WHOLE, _PART = "whole", "part"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d{{10}})-({_WHOLE}|{_PART})(?:-batch(\d+))?")
_VERSION, _DELETED = "_version", "_deleted"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class _Version:
    number: int
    is_whole: bool
    batch_id: int | None
    path: str


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() is not None

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self._newest()
        return latest.number if latest else 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the latest commit came from this micro-batch, indicating a replay."""
        latest = self._newest() if batch_id is not None else None
        return latest is not None and latest.batch_id == batch_id

    def obsolete_paths(self) -> list[str]:
        """List superseded and abandoned folders, which can be deleted once no job reads them."""
        current = self._current()
        active_paths = {version.path for version in current}
        latest_number = current[0].number if current else 0
        return [
            v.path
            for v in self._listed()
            if v.number < latest_number and v.path not in active_paths
        ]

    def _listed(self) -> list[_Version]:
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            _Version(
                int(m[1]), m[2] == _WHOLE, m[3] and int(m[3]), self.folder.child(m[0])
            )
            for m in matches
        ]

    def _completed(self) -> Iterator[_Version]:
        for version in reversed(self._listed()):
            if self.folder.contains(f"{version.path.rpartition('/')[2]}/_SUCCESS"):
                yield version

    def _newest(self) -> _Version | None:
        return next(self._completed(), None)

    def _current(self) -> list[_Version]:
        """Return the committed versions that make up the current table state, newest first."""
        current = []
        for version in self._completed():
            current.append(version)
            if version.is_whole:
                break
        return current

    def _next_number(self) -> int:
        return max((version.number for version in self._listed()), default=0) + 1

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None = None) -> str:
        return _write_rows(rows, self._path(self._next_number(), kind, batch_id))

    def _path(self, version_number: int, kind: str, batch_id: int | None = None) -> str:
        suffix = "" if batch_id is None else f"-batch{batch_id}"
        return self.folder.child(f"{version_number:010d}-{kind}{suffix}")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)


class SnapshotTable(_VersionedTable):
    """A table, report or export that is fully overwritten on each run."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` as Parquet and read back the result."""
        return self._scan([self._write(rows, _WHOLE)], rows.schema)

    def replace_in_parts(self, parts: Iterable[DataFrame]) -> DataFrame:
        """Like `replace`, for one or more DataFrames, writing each before requesting the next."""
        with self.replacing() as path:
            for rows in parts:
                writer = rows.write.format("parquet").option(
                    _SUCCESS_MARKER_KEY, "false"
                )
                writer.mode("append").save(path)
        return self._scan([path], rows.schema)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new version path for multiple writes and commit it when the block succeeds."""
        path = self._path(self._next_number(), _WHOLE)
        yield path
        Folder(self.spark, path).touch("_SUCCESS")

    def export(self, rows: DataFrame, file_format: str, **options: str) -> str:
        """Overwrite the table with `rows` in `file_format` and return the output path."""
        return _write_rows(
            rows, self._path(self._next_number(), _WHOLE), file_format, **options
        )

    def location(self) -> str:
        """Return the path of the latest committed version."""
        latest = self._newest()
        if latest is None:
            raise LoadError(f"Nothing has been written to {self.folder.path}")
        return latest.path

    def read(self) -> DataFrame:
        return self._scan([self.location()])


class AppendTable(_VersionedTable):
    """An append-only table. A missing table reads as empty."""

    _batch_number: int | None = None
    _last_batch: _Version | None = None

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `rows` and read them back. A replayed micro-batch is not written again.

        A stream is the table's only writer, so only its first batch lists the existing versions.
        """
        if batch_id is None:
            return self._scan([self._write(self._conform(rows), _PART)])
        if self._batch_number is None:
            self._batch_number, self._last_batch = (
                self._next_number() - 1,
                self._newest(),
            )
        if self._last_batch is None or self._last_batch.batch_id != batch_id:
            self._batch_number += 1
            path = _write_rows(
                self._conform(rows), self._path(self._batch_number, _PART, batch_id)
            )
            self._last_batch = _Version(self._batch_number, False, batch_id, path)
        return self._scan([self._last_batch.path])

    def read(self) -> DataFrame:
        return self._scan([version.path for version in self._current()])


class KeyedTable(_VersionedTable):
    """A merge-on-read table whose upsert cost scales with the change size, not the table size.

    A key may have multiple rows, and null is a valid key. The table is compacted after
    `max_changes` incremental writes. A missing table reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(self._conform(rows), _WHOLE, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically remove the `deleted` keys and insert or replace all rows per key in `rows`.

        If `batch_id` is given, replaying a micro-batch is a no-op.
        """
        if self.has_batch(batch_id):
            return
        n_versions = len(self._current())
        if n_versions == 0:
            self.replace(rows, batch_id)
            return
        self._write_change(rows, deleted, batch_id)
        if n_versions >= self.max_changes:
            self.replace(self.read(), batch_id)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read the table prefiltered to the join keys in `rows`. May include false positives."""
        return (
            bloom_prefilter(self.read(), rows.select(*self.keys))
            if self.exists()
            else self.read()
        )

    def read(self) -> DataFrame:
        current = self._current()
        base = self._scan([version.path for version in current if version.is_whole])
        change_paths = [version.path for version in current if not version.is_whole]
        if not change_paths:
            return base
        changes = self._changes(change_paths)
        if len(change_paths) == 1:
            changed_keys = changes.select(*self.keys)
        else:
            changed_keys = changes.groupBy(*self.keys).agg(
                F.max(_VERSION).alias(_VERSION)
            )
        if fits_broadcast(changed_keys):
            changed_keys = F.broadcast(changed_keys)
            unchanged = null_safe_join(base, changed_keys, self.keys, "left_anti")
        else:
            unchanged = anti_join_keys(base, changed_keys.select(*self.keys))
        if len(change_paths) > 1:
            changes = null_safe_join(
                changes, changed_keys, [*self.keys, _VERSION], "left_semi"
            )
        return unchanged.unionByName(
            changes.filter(~F.col(_DELETED)).drop(_DELETED, _VERSION)
        )

    def _changes(self, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(_DELETED, "boolean").add(_VERSION, "long")
        )
        return self._scan(paths, schema)

    def _write_change(
        self, rows: DataFrame, deleted: DataFrame | None, batch_id: int | None = None
    ) -> str:
        changes = self._conform(rows).withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned = changes.withColumn(
            _VERSION, F.lit(self._next_number()).cast("bigint")
        )
        return self._write(versioned, _PART, batch_id)


def _write_rows(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> str:
    rows.write.format(file_format).options(
        **options, **{_SUCCESS_MARKER_KEY: "true"}
    ).save(path)
    return path
