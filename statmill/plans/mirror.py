"""Jobs that inspect the source directories and maintain their mirror."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.notices import log, log_row_count
from statmill.operators import crawling, listings, mirroring
from statmill.operators.mirroring import FILE_KEY
from statmill.plans.inputs import landed_files, build_recorded_transport
from statmill.sources.fetching import DEFAULT_USER_AGENT, OnError, handle_failures
from statmill.sources.folders import add_file_metadata, list_folders
from statmill.sources.tables import has_table, read_table, single_column_table
from statmill.sources.transports import Transport
from statmill.storage.bodies import BodyStore
from statmill.storage.mirror import Mirror
from statmill.storage.plain_files import MirrorExport
from statmill.storage.scratch import materialize, own_scratch
from statmill.storage.workspace import Workspace

FETCHED_FOLDER = "fetched"


def sync_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
    transport: Transport | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Sync the mirror with its source directories, adding new files and deleting stale ones.

    Returns each file's outcome: 'added', 'failed', 'deleted', 'kept', or 'skipped' if the
    directory's index failed or is empty. With `allow_empty`, an empty index is not treated as
    an outage, and that directory's files are deleted.
    """
    workspace = Workspace(spark, output_dir)
    mirror = _open_mirror(workspace, data_dir)
    transport = transport or build_recorded_transport(spark, data_dir)
    with own_scratch(spark):
        sync_results = mirror.sync(
            _current(spark, data_dir, allow_empty), transport, user_agent
        )
        return workspace.snapshot("sync_outcome").replace(sync_results.drop("n_bytes"))


def compact_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
    transport: Transport | None = None,
    min_dead_share: float = 0.0,
    min_pack_bytes: int = 0,
) -> DataFrame:
    """Sync the mirror, then compact Parquet files that still contain deleted files' data.

    Files and folders eligible for expiration are written to `expirable_paths`. Returns file and
    byte counts per directory, both retained and deleted by this sync. Parquet files with a
    reclaimable fraction below `min_dead_share` are skipped; those smaller than `min_pack_bytes`
    are merged.
    """
    workspace = Workspace(spark, output_dir)
    mirror = _open_mirror(workspace, data_dir)
    transport = transport or build_recorded_transport(spark, data_dir)
    with own_scratch(spark):
        sync_results = mirror.sync(_current(spark, data_dir), transport, user_agent)
        expirable_paths = mirror.compact(min_dead_share, min_pack_bytes)
        log.info("Paths that may be expired: %d", len(expirable_paths))
        workspace.snapshot("expirable_paths").replace(
            single_column_table(spark, "path", expirable_paths)
        )
        storage_usage = mirroring.summarize_storage_by_directory(
            mirror.files(), sync_results
        )
        return workspace.snapshot("compaction").replace(storage_usage)


def export_mirror_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
    transport: Transport | None = None,
) -> DataFrame:
    """Sync the mirror, then incrementally export it as plain files under `mirror_files`.

    Returns each file's path in that folder, with its size and checksum as read back. Previously
    exported files that are no longer in the mirror are listed in `expirable_exports`.
    """
    workspace = Workspace(spark, output_dir)
    mirror = _open_mirror(workspace, data_dir)
    export = MirrorExport(workspace)
    transport = transport or build_recorded_transport(spark, data_dir)
    with own_scratch(spark):
        mirror.sync(_current(spark, data_dir), transport, user_agent)
    export.update(mirror)
    expirable_paths = workspace.snapshot("expirable_exports").replace(
        export.expirable_paths()
    )
    log_row_count(
        expirable_paths,
        "Exported files that were deleted at the source and may be expired",
    )
    return export.files()


def refresh_changed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
    transport: Transport | None = None,
) -> DataFrame:
    """Refresh mirrored files modified in place at the source, which a sync does not detect."""
    workspace = Workspace(spark, output_dir)
    mirror = _open_mirror(workspace, data_dir)
    with own_scratch(spark):
        refresh_results = mirror.refresh(
            transport or build_recorded_transport(spark, data_dir), user_agent
        )
        return workspace.snapshot("refresh_outcome").replace(refresh_results)


def plan_mirror_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run a sync: store the new and stale file names and return counts per directory."""
    workspace = Workspace(spark, output_dir)
    current_listings = _materialize_listings(spark, data_dir)
    comparison = materialize(
        _compare_with_landed(
            current_listings, landed_files(spark, data_dir, output_dir)
        )
    )
    workspace.snapshot("new_files").replace(mirroring.new_files(comparison))
    workspace.snapshot("stale_files").replace(mirroring.stale_files(comparison))
    return mirroring.summarize_plan(current_listings, comparison)


def new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the files that the next sync would download."""
    mirrored_files = landed_files(spark, data_dir, output_dir)
    return mirroring.new_files(
        _compare_with_landed(_materialize_listings(spark, data_dir), mirrored_files)
    )


def stale_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the files that the next sync would delete."""
    mirrored_files = landed_files(spark, data_dir, output_dir)
    return mirroring.stale_files(
        _compare_with_landed(_materialize_listings(spark, data_dir), mirrored_files)
    )


def fetch_urls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
    on_error: OnError = "skip",
    transport: Transport | None = None,
) -> DataFrame:
    """Re-download every landed file, storing each response body or error.

    Bodies are written to a `BodyStore` keyed by URL under `fetched`. Later runs fetch only
    changed files, and an interrupted run resumes where it stopped.
    """
    urls = (
        mirroring.with_url(landed_files(spark, data_dir, output_dir))
        .select("url")
        .distinct()
    )
    store = BodyStore(Workspace(spark, output_dir), FETCHED_FOLDER, ["url"])
    responses = store.renew(
        urls, transport or build_recorded_transport(spark, data_dir), user_agent
    )
    responses = responses.withColumn("ok", F.col("error").isNull())
    handle_failures(responses, on_error)
    return responses.select("url", "ok", "status", "n_bytes", "sha256", "error")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target of every link on every index page, in page order."""
    pages = read_table(spark, data_dir, "index_pages")
    return listings.extract_links(pages.select("page_id", "html"))


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source directory's current files, and warn about directories that list none."""
    current_listings = _materialize_listings(spark, data_dir)
    dirs_without_files = current_listings.filter(F.col("state") != "ready").select(
        "dir_url", "state"
    )
    log_row_count(dirs_without_files, "Directories that list no files")
    return listings.source_files(current_listings)


def list_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """List the landed files, or the files in `folders` if provided, with sizes and checksums."""
    if folders:
        files = add_file_metadata(
            list_folders(spark, folders), F.col("uri"), F.col("name")
        ).dropna()
    else:
        files = landed_files(spark, data_dir, output_dir)
    return files.select(*FILE_KEY, "n_bytes", "sha256")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when files were added to or removed from each directory listing."""
    return listings.listing_changes(read_table(spark, data_dir, "index_pages"))


def download_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloads that are still failing and when each started to fail."""
    return mirroring.find_failing_downloads(
        read_table(spark, data_dir, "file_responses")
    )


def duplicate_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find mirrored files with identical content and report the storage used by duplicates."""
    return mirroring.find_duplicate_files(landed_files(spark, data_dir, output_dir))


def crawl_directory_tree(
    spark: SparkSession, data_dir: str, root_path: str = "/pub/"
) -> DataFrame:
    """Recursively crawl directory links from each host's root index."""
    return crawling.crawl(read_table(spark, data_dir, "index_pages"), root_path)


def _current(
    spark: SparkSession, data_dir: str, allow_empty: bool = False
) -> DataFrame:
    return listings.get_current_listings(
        read_table(spark, data_dir, "index_pages"), allow_empty
    )


def _materialize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_current(spark, data_dir))


def _compare_with_landed(current_listings: DataFrame, landed: DataFrame) -> DataFrame:
    return mirroring.compare_files(
        current_listings, landed.select(*FILE_KEY, "n_bytes")
    )


def _open_mirror(workspace: Workspace, data_dir: str) -> Mirror:
    spark, mirror = workspace.spark, Mirror(workspace)
    if has_table(spark, data_dir, "landed_files"):
        mirror.adopt(read_table(spark, data_dir, "landed_files"))
    return mirror
