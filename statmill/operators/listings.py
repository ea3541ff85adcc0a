"""Extract current and historical file listings from source directory index pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.markup import anchor_hrefs
from statmill.functions.responses import is_ok
from statmill.functions.urls import file_url, linked_file_names
from statmill.operators.ordering import SkewedKeys, with_lag_or_lead
from statmill.operators.ranking import latest_per_key_wide_rows

PAGE_ORDER = ("fetched_at", "page_id")


def extract_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Return one row per link, replacing the HTML column with the link's `position` and `href`."""
    other_cols = [name for name in pages.columns if name != html_col]
    return pages.select(
        *other_cols,
        F.posexplode(anchor_hrefs(F.col(html_col))).alias("position", "href")
    )


def get_current_listings(pages: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Return `dir_url`, `state` and `names` from the latest page of each directory.

    The state is 'failed' on error, 'empty' if the page has no file links, and 'ready' otherwise.
    Only ready directories have names, one per link. A failed page never falls back to an older one.
    With `allow_empty`, a page without files is treated as valid and its directory is ready.
    """
    latest_pages = latest_per_key_wide_rows(pages, ["url"], PAGE_ORDER)
    is_success = is_ok(F.col("status"))
    names = _coalesce_to_empty_array(
        F.when(is_success, linked_file_names(F.col("html")))
    )
    is_ready = (F.size("names") > 0) | F.lit(allow_empty)
    state = F.when(~is_success, "failed").when(is_ready, "ready").otherwise("empty")
    return latest_pages.withColumn("names", names).select(
        F.col("url").alias("dir_url"), state.alias("state"), "names"
    )


def explode_distinct_names(listings: DataFrame) -> DataFrame:
    """Return one row per directory and file name, deduplicating per page to avoid a shuffle."""
    return listings.select(
        "dir_url", F.explode(F.array_distinct("names")).alias("name")
    )


def source_files(listings: DataFrame) -> DataFrame:
    """Return each listed file with its download URL and link count."""
    return (
        listings.select("dir_url", F.explode("names").alias("name"))
        .groupBy("dir_url", "name")
        .agg(_file_url(), F.count("*").alias("n_links"))
    )


def summarize_listing_history(pages: DataFrame) -> DataFrame:
    """Return each file's first and last seen timestamps and page count. Supports streaming."""
    names = F.array_distinct(linked_file_names(F.col("html")))
    return (
        pages.filter(is_ok(F.col("status")))
        .select(
            F.col("url").alias("dir_url"), "fetched_at", F.explode(names).alias("name")
        )
        .groupBy("dir_url", "name")
        .agg(
            _file_url(),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_pages"),
        )
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Return the file names added or removed between consecutive pages of each directory.

    Failed and empty pages are skipped so that an outage is not reported as removed files.
    """
    names = F.array_distinct(linked_file_names(F.col("html")))
    # Exploding a one-element array filters out the empty listings without parsing them twice.
    non_empty_names = F.explode(
        F.filter(F.array(names), lambda listing: F.size(listing) > 0)
    )
    valid_pages = pages.filter(is_ok(F.col("status"))).select(
        "url", *PAGE_ORDER, non_empty_names.alias("names")
    )
    skewed_keys = SkewedKeys(pages, ["url"])
    lagged_df = with_lag_or_lead(
        valid_pages,
        ["url"],
        PAGE_ORDER,
        "names",
        "before",
        offset=-1,
        crowded=skewed_keys,
    )
    previous_names = _coalesce_to_empty_array(F.col("before"))
    changes = F.create_map(
        F.lit("added"),
        F.array_except("names", previous_names),
        F.lit("removed"),
        F.array_except(previous_names, "names"),
    )
    return lagged_df.select(
        "url", *PAGE_ORDER, F.explode(changes).alias("change", "names")
    ).select(
        "page_id",
        F.explode("names").alias("name"),
        F.col("url").alias("dir_url"),
        "fetched_at",
        "change",
    )


def _file_url() -> Column:
    return file_url(F.col("dir_url"), F.col("name")).alias("file_url")


def _coalesce_to_empty_array(names: Column) -> Column:
    return F.coalesce(names, F.array().cast("array<string>"))
