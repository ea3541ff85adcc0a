"""Store the latest valid response for each population URL as a table and as plain JSON files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.errors import LoadError
from statmill.functions.responses import is_valid_response, one_line_json
from statmill.notices import Tally, log
from statmill.operators.population import RESPONSE_ORDER, summarize_calls
from statmill.operators.ranking import filter_newer_than_stored, with_group_row_number
from statmill.sources.tables import empty_table
from statmill.storage.filesystem import Folder
from statmill.storage.plain_files import safe_file_name, write_files
from statmill.storage.scratch import materialize
from statmill.storage.workspace import Workspace

SNAPSHOT_FOLDER = "landing/population"
EXPORT_FOLDER = "population_export"
EXTRACT_FOLDER = "population_extracts"
POPULATION_FILE = "population_data/population_data.json"
BUCKET_BYTES = 64 * 1024 * 1024

_SCHEMA = "url string, response_id bigint, fetched_at timestamp_ntz, body string"
_PARTITION_SCHEMA = "n_buckets int, bucket int"
_INDEX_SCHEMA = "url string, response_id bigint, sha256 string, line_no int"


class SnapshotStore:
    """Stores one single-line JSON snapshot per URL, replaced only by a newer valid response."""

    def __init__(self, workspace: Workspace):
        self._table = workspace.keyed(SNAPSHOT_FOLDER, _SCHEMA, ["url"])

    def read(self) -> DataFrame:
        return self._table.read()

    def update(self, responses: DataFrame) -> DataFrame:
        """Upsert snapshots from API responses and log failed calls.

        Returns one row per requested URL with its current snapshot (null columns if it has none),
        the number of rejected responses, and whether the latest response was rejected.
        """
        log_columns = ["url", "n_rejected", "last_failed", "last_status"]
        failures = Tally(
            {
                "Population urls with failed calls": (
                    F.col("n_rejected") > 0,
                    log_columns,
                )
            }
        )
        calls = materialize(failures.watch(summarize_calls(responses)))
        failures.log()
        updates = calls.filter(F.col("response_id").isNotNull())
        if self._table.exists():
            updates = filter_newer_than_stored(
                updates, self._table.read_for(updates), ["url"], RESPONSE_ORDER
            )
        self._table.upsert(updates.withColumn("body", one_line_json(F.col("body"))))
        return calls.select("url", "n_rejected", "last_failed").join(
            self.read(), "url", "left"
        )


class SnapshotExport:
    """Exports snapshots as JSON Lines, with the number of files determined by data size.

    URLs are hashed into buckets. `lines/n_buckets=N/bucket=B` contains one file sorted by URL, and
    the matching partition under `index` maps each URL to its line. A lookup can prune to a single
    bucket using only the partition paths. Each export replaces the previous one.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._spark = workspace.spark
        self._versions = workspace.snapshot(EXPORT_FOLDER)

    def replace(self, snapshots: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> None:
        """Export the rows of a `SnapshotStore` into buckets of about `bucket_bytes`."""
        n_bytes = snapshots.agg(F.sum(F.octet_length("body") + 1)).first()[0] or 1
        n_buckets = -(-n_bytes // bucket_bytes)
        bucketed = snapshots.withColumn(
            "bucket", _bucket(F.col("url"), F.lit(n_buckets))
        )
        lines = bucketed.repartition(n_buckets, "bucket").sortWithinPartitions(
            "bucket", "url"
        )
        index_entries = bucketed.select(
            "bucket", "url", "response_id", F.sha2("body", 256).alias("sha256")
        )
        outputs = [
            ("lines", "text", lines.select("bucket", "body")),
            (
                "index",
                "parquet",
                with_group_row_number(
                    index_entries, ["bucket"], [F.asc("url")], "line_no"
                ),
            ),
        ]
        with self._versions.replacing() as folder:
            for name, file_format, rows in outputs:
                writer = rows.write.format(file_format).partitionBy("bucket")
                writer.save(f"{folder}/{name}/n_buckets={n_buckets}")

    def index(self) -> DataFrame:
        """Return each URL's `response_id`, `bucket`, 1-based `line_no` and line `sha256`."""
        reader = self._spark.read.schema(f"{_INDEX_SCHEMA}, {_PARTITION_SCHEMA}")
        return reader.parquet(f"{self._versions.location()}/index")

    def read(self, url: str | None = None) -> DataFrame:
        """Read the exported `url`, `response_id` and `json_line`, optionally for a single URL."""
        reader = self._spark.read.schema("json_line string")
        index = self.index()
        lines = reader.text(f"{self._versions.location()}/lines")
        if "bucket" not in lines.columns:
            lines = empty_table(self._spark, f"json_line string, {_PARTITION_SCHEMA}")
        if url is not None:
            bucket_filter = F.col("bucket") == _bucket(F.lit(url), F.col("n_buckets"))
            index = index.filter(bucket_filter & (F.col("url") == url))
            lines = lines.filter(bucket_filter)
        join_keys = ["bucket", "sha256"]
        lines = lines.withColumn("sha256", F.sha2("json_line", 256)).dropDuplicates(
            join_keys
        )
        return index.join(lines, join_keys).select("url", "response_id", "json_line")

    def extract(self, url: str) -> DataFrame:
        """Write one URL's snapshot to its own file and return `url`, `response_id` and `path`."""
        file_name = F.concat(safe_file_name(F.col("url")), F.lit(".json"))
        snapshot = materialize(self.read(url).withColumn("path", file_name))
        if snapshot.isEmpty():
            raise LoadError(f"No snapshot of {url} has been exported")
        folder = Folder(self._spark, self._workspace.path(EXTRACT_FOLDER))
        write_files(
            snapshot.withColumn("content", _to_file_content(F.col("json_line"))), folder
        )
        path = F.concat(F.lit(folder.child("")), "path").alias("path")
        return snapshot.select("url", "response_id", path)


class SnapshotFile:
    """Stores one source's snapshot as a single-line JSON file at a fixed path."""

    def __init__(self, workspace: Workspace):
        self.path = workspace.path(POPULATION_FILE)
        self._spark = workspace.spark
        self._held = workspace.snapshot("population_data_origin")

    def update(self, responses: DataFrame, landed: DataFrame) -> None:
        """Write the latest of the current snapshot, the `landed` snapshot and the valid responses.

        The landed snapshot takes precedence over a response with the same timestamp. The selection
        is persisted before the file is atomically replaced, so a rerun completes an interrupted
        update.
        """
        is_valid = is_valid_response(F.col("status"), F.col("body"))
        candidates = responses.withColumn("is_good", is_valid).unionByName(
            landed.select(F.col("landed_at").alias("fetched_at"), "body"),
            allowMissingColumns=True,
        )
        if self._held.exists():
            current = self._held.read().select("kept.*")
            candidates = candidates.unionByName(current, allowMissingColumns=True)
        sort_key = F.struct("fetched_at", F.isnull("response_id"), "response_id")
        is_eligible = F.coalesce("is_good", F.isnotnull("body"))
        latest = candidates.agg(
            F.max_by(
                F.struct(*RESPONSE_ORDER, "body"), F.when(is_eligible, sort_key)
            ).alias("kept"),
            F.max_by(
                F.struct("is_good", "url", "status"),
                F.when(F.isnotnull("is_good"), sort_key),
            ).alias("last_call"),
        )
        stored = self._held.replace(latest)
        is_missing, last_call = stored.select(F.isnull("kept"), "last_call").first()
        if last_call and not last_call.is_good:
            log.warning("The newest call to %s failed, with status %s", *last_call[1:])
        if is_missing:
            raise LoadError(
                "Cannot publish the population: there is no snapshot or good answer"
            )
        folder, _, file_name = self.path.rpartition("/")
        content = _to_file_content(one_line_json(F.col("kept.body"))).alias("content")
        write_files(
            stored.select(F.lit(file_name).alias("path"), content),
            Folder(self._spark, folder),
        )

    def read(self) -> DataFrame:
        """Return the file's `body` and source `response_id` (null for a landed snapshot)."""
        (response_id,) = self._held.read().select("kept.response_id").first()
        text = self._spark.read.text(self.path, wholetext=True).toDF("body")
        return text.withColumn("response_id", F.lit(response_id).cast("bigint"))


def _bucket(url: Column, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(url), n_buckets).cast("int")


def _to_file_content(line: Column) -> Column:
    return F.concat(line, F.lit("\n")).cast("binary")
