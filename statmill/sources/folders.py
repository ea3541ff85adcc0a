"""List and read folders of any size.

Listing a folder is sequential, so that step only emits file names, in batches. Fetching metadata
and reading contents are then distributed across the cluster.
"""

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.sources.tables import SCHEMAS
from statmill.storage.filesystem import Folder
from statmill.storage.scratch import new_intermediate_path

# Columns added by `add_file_metadata`, with their Spark and Arrow types.
FILE_METADATA_COLUMNS = {
    "n_bytes": ("bigint", pa.int64()),
    "modified_ns": ("bigint", pa.int64()),
    "sha256": ("string", pa.string()),
}
LISTING_BATCH_SIZE = 50_000

_LISTING_SCHEMA = "dir_url string, uri string, name string"
_READ_CHUNK_BYTES = 4 * 1024 * 1024


def list_folders(
    spark: SparkSession, folders: Sequence[str], page_names: int = LISTING_BATCH_SIZE
) -> DataFrame:
    """List files non-recursively, returning each `name` with its folder's `dir_url` and `uri`.

    A missing folder is treated as empty. Unlike Spark's `binaryFile` source, this includes empty
    files and names that start with '_' or '.'. No process holds more than `page_names` entries in
    memory. Mounted folders are listed on the executors. Other stores are listed through the
    session's file system, because Arrow cannot paginate their listings.
    """

    def list_mounted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (location for batch in batches for location in batch.to_pylist())
        return _iter_listing_batches(
            locations, lambda location: _list_local_files(location["uri"]), page_names
        )

    dir_urls = dict.fromkeys(str(folder).rstrip("/") + "/" for folder in folders)
    locations = [{"dir_url": url, "uri": Folder(spark, url).uri()} for url in dir_urls]
    mounted_locations = [
        location for location in locations if location["uri"].startswith("file:")
    ]
    mounted_table = pa.Table.from_pylist(
        mounted_locations, pa.schema({"dir_url": pa.string(), "uri": pa.string()})
    )
    listing_df = spark.createDataFrame(mounted_table).mapInArrow(
        list_mounted, _LISTING_SCHEMA
    )

    remote_locations = (
        location for location in locations if not location["uri"].startswith("file:")
    )
    staging_dir = Folder(spark, new_intermediate_path(spark))
    for batch in _iter_listing_batches(
        remote_locations,
        lambda location: Folder(spark, location["dir_url"]).file_names(),
        page_names,
    ):
        batch_df = spark.createDataFrame(pa.Table.from_batches([batch]))
        batch_df.coalesce(1).write.mode("append").parquet(staging_dir.path)
    return (
        listing_df.union(spark.read.schema(_LISTING_SCHEMA).parquet(staging_dir.path))
        if staging_dir.exists()
        else listing_df
    )


def add_file_metadata(
    df: DataFrame, folder_uri: Column, file_name: Column
) -> DataFrame:
    """Add each file's `n_bytes`, `modified_ns` and `sha256`, all null if it does not exist.

    Files are read in chunks of a few megabytes. If a row already has these columns and the file's
    size and modification time are unchanged, the checksum is reused without opening the file.
    """

    def append_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(fs.FileSystem.from_uri)
        for batch in batches:
            files = batch.select(["_uri", "_name", *FILE_METADATA_COLUMNS]).to_pylist()
            metadata = [
                _get_file_metadata(
                    *_resolve_path(resolve_uri, file["_uri"], file["_name"]), file
                )
                for file in files
            ]
            batch = batch.select(passthrough_columns)
            for column, (_, arrow_type) in FILE_METADATA_COLUMNS.items():
                batch = batch.append_column(
                    column,
                    pa.array([entry.get(column) for entry in metadata], arrow_type),
                )
            yield batch

    passthrough_columns = [
        column for column in df.columns if column not in FILE_METADATA_COLUMNS
    ]
    missing_columns = {
        c: F.lit(None).cast(FILE_METADATA_COLUMNS[c][0])
        for c in FILE_METADATA_COLUMNS
        if c not in df.columns
    }
    files_df = df.withColumns(
        {"_uri": folder_uri, "_name": file_name, **missing_columns}
    )
    metadata_ddl = ", ".join(
        f"{column} {spark_type}"
        for column, (spark_type, _) in FILE_METADATA_COLUMNS.items()
    )
    schema = StructType(
        [*df.select(*passthrough_columns).schema, *StructType.fromDDL(metadata_ddl)]
    )
    return _repartition_for_file_io(files_df, "_uri", "_name").mapInArrow(
        append_metadata, schema
    )


def scan_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the files found by `list_folders`, including content, into the `landed_files` schema."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(fs.FileSystem.from_uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            filesystem, path = _resolve_path(resolve_uri, file.pop("uri"), file["name"])
            landed_at = pa.array(
                [filesystem.get_file_info(path).mtime_ns // 1000], pa.timestamp("us")
            )
            with filesystem.open_input_stream(path, compression=None) as stream:
                file_data = {"landed_at": landed_at, "content": [stream.read()]}
            yield pa.record_batch(
                {column: [value] for column, value in file.items()} | file_data
            )

    listing_df = _repartition_for_file_io(list_folders(spark, folders), "uri", "name")
    return listing_df.mapInArrow(read_files, SCHEMAS["landed_files"])


def _iter_listing_batches(
    locations: Iterator[dict],
    list_files: Callable[[dict], Iterator[str]],
    page_names: int,
) -> Iterator[pa.RecordBatch]:
    entries = (
        location | {"name": name}
        for location in locations
        for name in list_files(location)
    )
    while batch := list(islice(entries, page_names)):
        yield pa.RecordBatch.from_pylist(batch)


def _list_local_files(uri: str) -> Iterator[str]:
    try:
        entries = os.scandir(fs.FileSystem.from_uri(uri)[1])
    except FileNotFoundError:
        return
    with entries:
        yield from (entry.name for entry in entries if entry.is_file())


def _repartition_for_file_io(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition with an explicit partition count to prevent AQE from coalescing partitions.

    The rows are small, but the files they refer to can be large.
    """
    spark = df.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(n_shuffle_partitions, spark.sparkContext.defaultParallelism), *columns
    )


def _resolve_path(
    resolve_uri: Callable, uri: str, file_name: str
) -> tuple[fs.FileSystem, str]:
    filesystem, root = resolve_uri(uri)
    return filesystem, f"{root.rstrip('/')}/{file_name}"


def _get_file_metadata(
    filesystem: fs.FileSystem, path: str, cached_metadata: dict
) -> dict:
    info = filesystem.get_file_info(path)
    if not info.is_file:
        return {}
    if (info.size, info.mtime_ns) == (
        cached_metadata["n_bytes"],
        cached_metadata["modified_ns"],
    ):
        return cached_metadata
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(min(info.size + 1, _READ_CHUNK_BYTES)):
            digest.update(chunk)
    return {
        "n_bytes": info.size,
        "modified_ns": info.mtime_ns,
        "sha256": digest.hexdigest(),
    }
