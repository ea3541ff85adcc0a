"""Export rows as plain files that any tool can open.

Tasks write them through Arrow file systems: local, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.notices import Tally, log
from statmill.operators.mirroring import FILE_KEY
from statmill.sources.folders import FILE_METADATA_COLUMNS, add_file_metadata
from statmill.storage.filesystem import Folder, temporary_folder, written_whole
from statmill.storage.mirror import Mirror
from statmill.storage.workspace import Workspace

EXPORT_FOLDER = "mirror_files"

# Names that file systems reject or interpret as a path, or that could collide with a sanitized name.
_UNSAFE_NAME_PATTERN = r"[/\\:\p{Cntrl}]|\A\.{0,2}\z|~[0-9a-f]{32}\z"
_MAX_NAME_BYTES = 255
_MAX_PREFIX_CHARS = 100


def write_files(files_df: DataFrame, folder: Folder) -> None:
    """Write each row's `content` to its relative `path`, skipping files that are unchanged.

    Each file is written atomically. Temporary files are staged next to `folder`, never inside it.
    """
    spark, uri = files_df.sparkSession, folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        staging_dir = fs.FileSystem.from_uri(staging_uri)[1]
        last_created_dir = None
        for batch in batches:
            for relative_path, scalar in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                if {"", ".", ".."} & set(relative_path.split("/")):
                    raise ValueError(f"{relative_path!r} is not a path inside {uri}")
                path = f"{root}/{relative_path}"
                content = scalar.as_buffer()
                if last_created_dir != path.rpartition("/")[0]:
                    last_created_dir = path.rpartition("/")[0]
                    filesystem.create_dir(last_created_dir)
                if not _file_has_content(filesystem, path, content):
                    with written_whole(filesystem, path, staging_dir) as stream:
                        stream.write(content)
        yield from ()

    with temporary_folder(
        spark, folder.qualified().rpartition("/")[0]
    ) as staging_folder:
        staging_uri = staging_folder.uri()
        write_df = files_df.select("path", "content").mapInArrow(
            write_partition, "path string"
        )
        write_df.write.format("noop").mode("overwrite").save()


def export_path(dir_url: Column, name: Column) -> Column:
    """Build a file's export path from its sanitized directory URL and name, sanitized if unsafe."""
    is_unsafe = name.rlike(_UNSAFE_NAME_PATTERN) | (
        F.octet_length(name) > _MAX_NAME_BYTES
    )
    file_name = F.when(is_unsafe, safe_file_name(name)).otherwise(name)
    return F.concat(safe_file_name(dir_url), F.lit("/"), file_name)


def safe_file_name(text: Column) -> Column:
    """Sanitize text into a file name made of a readable prefix, '~' and a hash of the text."""
    prefix = F.left(
        F.regexp_replace(text, r"[^A-Za-z0-9.-]+", "_"), F.lit(_MAX_PREFIX_CHARS)
    )
    return F.concat(prefix, F.lit("~"), F.left(F.sha2(text, 256), F.lit(32)))


class MirrorExport:
    """Export of the mirror as plain files, with one folder per source directory.

    An inventory tracks each file's last observed size, modification time and checksum. An update
    checks every file's metadata, but reads only files whose size or time has changed, and writes
    only those that are missing or differ. This also repairs an interrupted or modified export.

    Files deleted from the mirror are excluded from `files` and listed by `expirable_paths`. As
    with all output from earlier runs, they are not physically deleted here.
    """

    def __init__(self, workspace: Workspace):
        self.folder = Folder(workspace.spark, workspace.path(EXPORT_FOLDER))
        self._inventory = workspace.snapshot(f"{EXPORT_FOLDER}_inventory")

    def update(self, mirror: Mirror) -> None:
        """Sync the export with the mirror."""
        path = export_path(F.col("dir_url"), F.col("name")).alias("path")
        inventory_df = mirror.files().select(
            *FILE_KEY, path, F.col("sha256").alias("wanted")
        )
        if self._inventory.exists():
            previous_df = self._inventory.read().drop("wanted")
            inventory_df = inventory_df.join(previous_df, [*FILE_KEY, "path"], "full")
        needs_export = F.col("wanted").isNotNull() & ~F.col("wanted").eqNullSafe(
            F.col("sha256")
        )
        pending_tally = Tally({"due": (needs_export, [])})
        # Record paths before writing files so that an interrupted run leaves no untracked files.
        inspected_df = self._inspected(inventory_df).dropna(
            how="all", subset=["wanted", "sha256"]
        )
        inventory_df = self._inventory.replace(pending_tally.watch(inspected_df))
        log.info("Files to export: %d", pending_tally.count("due"))
        if pending_tally.count("due"):
            pending_df = mirror.files_named(inventory_df.filter(needs_export))
            write_files(pending_df.select(path, "content"), self.folder)
            written_df = self._inspected(
                inventory_df.filter(needs_export).drop(*FILE_METADATA_COLUMNS)
            )
            self._inventory.replace(
                inventory_df.filter(~needs_export).unionByName(written_df)
            )

    def files(self) -> DataFrame:
        """Return the relative `path`, size and checksum of each mirrored file's exported copy."""
        exported_df = self._inventory.read().filter(F.col("wanted").isNotNull())
        return exported_df.select(*FILE_KEY, "path", "n_bytes", "sha256")

    def expirable_paths(self) -> DataFrame:
        """Return the full `path` and `n_bytes` of each exported file no longer in the mirror."""
        stale_df = self._inventory.read().filter(F.col("wanted").isNull())
        return stale_df.select(
            F.concat(F.lit(self.folder.child("")), "path").alias("path"), "n_bytes"
        )

    def _inspected(self, inventory_df: DataFrame) -> DataFrame:
        return add_file_metadata(inventory_df, F.lit(self.folder.uri()), F.col("path"))


def _file_has_content(filesystem: fs.FileSystem, path: str, content: pa.Buffer) -> bool:
    if filesystem.get_file_info(path).size != content.size:
        return False
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read_buffer().equals(content)
