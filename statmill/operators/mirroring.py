"""Reconcile a mirror with its sources and audit its files and downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.responses import is_downloaded
from statmill.functions.urls import file_url
from statmill.operators.joins import lookup_join
from statmill.operators.listings import explode_distinct_names
from statmill.storage.scratch import materialize

FILE_KEY = ("dir_url", "name")


def with_checksums(files: DataFrame) -> DataFrame:
    """Add `n_bytes` and `sha256` so that downstream steps need not shuffle file content."""
    return files.withColumns(
        {
            "n_bytes": F.octet_length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )


def with_url(files: DataFrame) -> DataFrame:
    """Add each file's download `url`."""
    return files.withColumn("url", file_url(F.col("dir_url"), F.col("name")))


def compare_files(listings: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each listed or landed file with the landed columns and its sync status (`standing`).

    The status is 'new' if only listed, 'kept' if both, and 'stale' if only landed. Files in a
    directory that is not ready are 'skipped' so that an outage cannot empty the mirror.
    """
    listed = explode_distinct_names(listings).withColumn("_listed", F.lit(True))
    ready = listings.filter(F.col("state") == "ready").select(
        "dir_url", F.lit(True).alias("_ready")
    )
    mirrored = lookup_join(
        landed.withColumn("_landed", F.lit(True)), ready, ["dir_url"], "left"
    )
    sync_status = (
        F.when(F.col("_landed").isNull(), "new")
        .when(F.col("_listed"), "kept")
        .when(F.col("_ready"), "stale")
        .otherwise("skipped")
    )
    return mirrored.join(listed, list(FILE_KEY), "full").select(
        *landed.columns, sync_status.alias("standing")
    )


def new_files(comparison: DataFrame) -> DataFrame:
    """Return the files to download, with their `url`."""
    return with_url(comparison.filter(F.col("standing") == "new").select(*FILE_KEY))


def stale_files(comparison: DataFrame) -> DataFrame:
    """Return the files to delete, with their size."""
    return comparison.filter(F.col("standing") == "stale").select(*FILE_KEY, "n_bytes")


def summarize_plan(listings: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return each directory's state and its source, landed, new and stale file counts."""
    sync_status = F.col("standing")
    counts = comparison.groupBy("dir_url").agg(
        F.count_if(sync_status.isin("new", "kept")).alias("n_source"),
        F.count_if(sync_status != "new").alias("n_landed"),
        F.count_if(sync_status == "new").alias("n_new"),
        F.count_if(sync_status == "stale").alias("n_stale"),
        F.sum(F.when(sync_status == "stale", F.col("n_bytes"))).alias("stale_bytes"),
    )
    states = listings.select("dir_url", "state")
    return (
        states.join(counts, "dir_url", "full").fillna({"state": "no_index"}).fillna(0)
    )


def summarize_sync(listings: DataFrame, results: DataFrame) -> DataFrame:
    """Return each directory's sync success flag and its added, deleted and stored file counts."""
    action = F.col("action")
    counts = results.groupBy("dir_url").agg(
        F.count_if(action == "added").alias("n_added"),
        F.count_if(action == "deleted").alias("n_deleted"),
        F.count_if(action.isin("added", "kept", "skipped")).alias("n_stored"),
    )
    states = listings.select("dir_url", (F.col("state") == "ready").alias("succeeded"))
    return states.join(counts, "dir_url", "full").fillna(False).fillna(0)


def summarize_storage_by_directory(files: DataFrame, results: DataFrame) -> DataFrame:
    """Return per-directory counts and byte totals for live files and files deleted by a sync."""
    live = files.select("dir_url", "n_bytes", F.lit(True).alias("is_live"))
    purged = results.filter(F.col("action") == "deleted").select(
        "dir_url", "n_bytes", F.lit(False)
    )
    is_live = F.col("is_live")
    usage = (
        live.union(purged)
        .groupBy("dir_url")
        .agg(
            F.count_if(is_live).alias("n_files"),
            F.sum(F.when(is_live, F.col("n_bytes"))).alias("live_bytes"),
            F.count_if(~is_live).alias("n_purged"),
            F.sum(F.when(~is_live, F.col("n_bytes"))).alias("purged_bytes"),
        )
    )
    return usage.fillna(0)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return one row per group of non-empty duplicate files, using the `with_checksums` columns."""
    per_directory = (
        with_url(files)
        .filter(F.col("n_bytes") > 0)
        .groupBy("sha256", "n_bytes", "dir_url")
        .agg(
            F.count("*").alias("n_files"),
            F.min(F.struct("landed_at", "url")).alias("first"),
        )
    )
    return (
        per_directory.groupBy("sha256", "n_bytes")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.count("*").alias("n_dirs"),
            F.min("first").alias("first"),
        )
        .filter(F.col("n_files") > 1)
        .select(
            "sha256",
            "n_files",
            "n_dirs",
            (F.col("n_bytes") * (F.col("n_files") - 1)).alias("wasted_bytes"),
            F.col("first.url").alias("first_url"),
        )
    )


def find_failing_downloads(responses: DataFrame) -> DataFrame:
    """Summarize failures since the last success for each URL whose latest attempt failed."""
    attempts = materialize(
        responses.select(
            "url",
            F.struct("fetched_at", "response_id").alias("attempt"),
            "status",
            is_downloaded(F.col("status"), F.col("content")).alias("ok"),
        )
    )
    failing_urls = (
        attempts.groupBy("url")
        .agg(
            F.max(F.when(F.col("ok"), F.col("attempt"))).alias("last_success"),
            F.max("attempt").alias("last_attempt"),
        )
        .filter(~F.col("last_success").eqNullSafe(F.col("last_attempt")))
        .drop("last_attempt")
    )
    return (
        lookup_join(attempts.filter(~F.col("ok")), failing_urls, ["url"])
        .filter(
            F.col("last_success").isNull() | (F.col("attempt") > F.col("last_success"))
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("n_failures"),
            F.min("attempt.fetched_at").alias("failing_since"),
            F.max_by("status", "attempt").alias("last_status"),
            F.max("last_success.fetched_at").alias("last_success_at"),
        )
    )
