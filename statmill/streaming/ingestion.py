"""Streaming ingestion of index pages, downloads and API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.responses import is_downloaded, is_valid_response
from statmill.operators import series_files
from statmill.operators.listings import summarize_listing_history
from statmill.operators.mirroring import FILE_KEY
from statmill.operators.population import RESPONSE_ORDER, get_latest_population
from statmill.operators.ranking import latest_per_key, filter_newer_than_stored
from statmill.storage.scratch import staged
from statmill.streaming.runner import StreamJob

_QUEUE_SCHEMA = "dir_url string, name string, file_url string"
_FILE_VERSION_SCHEMA = "url string, response_id bigint, fetched_at timestamp_ntz"
_LINE_SCHEMA = (
    "url string, row_no bigint, response_id bigint, series_id string, year string, period string, "
    "value double, footnote_codes string, raw_line string"
)


def stream_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track when each source file was first and last listed, as index pages arrive.

    A file is appended to `download_queue` once, when it is first seen.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        listing_history = summarize_listing_history(job.read(data_dir, "index_pages"))
        files = job.workspace.keyed("source_files", listing_history.schema, FILE_KEY)
        queue = job.workspace.log("download_queue", _QUEUE_SCHEMA)

        def enqueue_new_files(updates: DataFrame, batch_id: int) -> None:
            new_files = updates.join(
                files.read_for(updates), list(FILE_KEY), "left_anti"
            )
            queue.append(new_files, batch_id)
            files.upsert(updates)

        job.handle(listing_history, "source_files", enqueue_new_files)
    return files.read()


def stream_load_series_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load downloaded data files, replacing a file's rows when a newer version arrives.

    The stored table also holds the raw text of malformed lines.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        is_data_file = F.substring_index("url", "/", -1).contains(
            series_files.DATA_FILE_MARKER
        )
        downloads = job.read(data_dir, "file_responses").filter(
            is_data_file & is_downloaded(F.col("status"), F.col("content"))
        )
        file_versions = job.workspace.keyed("editions", _FILE_VERSION_SCHEMA, ["url"])
        lines = job.workspace.keyed("file_rows", _LINE_SCHEMA, ["url"])

        def load_batch(batch: DataFrame, _: int) -> None:
            latest = latest_per_key(batch, ["url"], RESPONSE_ORDER)
            pending = filter_newer_than_stored(
                latest, file_versions.read(), ["url"], RESPONSE_ORDER
            )
            pending_with_size = pending.withColumn("n_bytes", F.octet_length("content"))
            with staged(pending_with_size, spark) as files:
                keys = ["url", "response_id"]
                parsed = series_files.parse_lines(
                    series_files.split_files(files, keys), keys
                )
                # Deleting by URL also clears old rows when the new version is empty. Versions are
                # recorded last, so a failure between the writes reloads the files on restart.
                lines.upsert(parsed, deleted=files)
                file_versions.upsert(files)

        job.for_each_batch(downloads, "file_rows", load_batch)
    return lines.read().drop("footnote_codes", "raw_line")


def stream_population_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each nation's yearly population as API responses arrive.

    A year missing from later responses keeps its last known value. Responses with a failed status
    or malformed JSON are quarantined in `rejected_responses`.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        responses = job.read(data_dir, "api_responses")
        rejected = responses.filter(~is_valid_response(F.col("status"), F.col("body")))
        job.append(rejected, "rejected_responses")
        table = job.upsert(
            get_latest_population(responses), "yearly_population", ["url", "year"]
        )
    return table.read()
