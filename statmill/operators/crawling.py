"""Build the directory tree from the links between index pages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.markup import anchor_hrefs
from statmill.functions.responses import is_ok
from statmill.functions.urls import resolve_link, url_path
from statmill.operators.listings import PAGE_ORDER
from statmill.operators.ranking import latest_per_key
from statmill.storage.scratch import materialize

# Union and materialize the levels at this interval to keep the query plan of a deep crawl small.
_LEVELS_PER_MERGE = 8


def extract_directory_links(pages: DataFrame) -> DataFrame:
    """Extract directory links (`source`, resolved `target`) from each URL's last successful fetch."""
    latest_pages = latest_per_key(
        pages.filter(is_ok(F.col("status"))), ["url"], PAGE_ORDER
    )
    hrefs = F.filter(anchor_hrefs(F.col("html")), lambda href: href.endswith("/"))
    return latest_pages.select(
        "url", F.explode(F.array_distinct(hrefs)).alias("href")
    ).select(
        F.col("url").alias("source"),
        resolve_link(F.col("url"), F.col("href")).alias("target"),
    )


def crawl(pages: DataFrame, root_path: str) -> DataFrame:
    """Return each URL's `depth` from the nearest root and its parent URL, `reached_from`.

    Roots are the URLs whose path is `root_path`. A breadth-first search materializes one level
    at a time until the frontier is empty. Unreachable URLs have a null depth.
    """
    urls = materialize(pages.select("url").distinct())
    links = materialize(extract_directory_links(pages))
    frontier = urls.filter(url_path(F.col("url")) == root_path).select(
        "url", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("reached_from")
    )
    levels, depth = [frontier], 0
    while not frontier.isEmpty():
        depth += 1
        if depth % _LEVELS_PER_MERGE == 0:
            levels = [materialize(_union(levels))]
        frontier = materialize(_expand_frontier(frontier, links, _union(levels), depth))
        levels.append(frontier)
    return urls.join(_union(levels), "url", "left")


def _expand_frontier(
    frontier: DataFrame, links: DataFrame, visited: DataFrame, depth: int
) -> DataFrame:
    """Return the unvisited URLs that `frontier` links to.

    A target with no page may be included, but has no outgoing links and is dropped by `crawl`.
    """
    # Aggregate before joining on the target to avoid skew: most pages link to the same few URLs.
    return (
        links.join(frontier.select(F.col("url").alias("source")), "source", "left_semi")
        .groupBy(F.col("target").alias("url"))
        .agg(F.min("source").alias("reached_from"))
        .join(visited.select("url"), "url", "left_anti")
        .select("url", F.lit(depth).alias("depth"), "reached_from")
    )


def _union(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels)
