"""Tests for the crawler against a reference breadth-first search."""

from random import Random
from urllib.parse import urljoin

from statmill.operators.crawling import crawl
from tests.support import assert_same_rows, at_minute, make_df


def breadth_first_search(links):
    visited = {url: (0, None) for url in links if url.endswith(".org/pub/")}
    frontier = sorted(visited)
    while frontier:
        next_frontier = []
        for source in frontier:
            for target in (urljoin(source, href) for href in links[source]):
                if target in links and target not in visited:
                    visited[target] = (visited[source][0] + 1, source)
                    next_frontier.append(target)
        frontier = sorted(next_frontier)
    return [(url, *visited.get(url, (None, None))) for url in links]


def make_index_pages(links):
    return [
        (
            page_id,
            url,
            at_minute(5),
            200,
            "".join(f'<a href="{href}">' for href in hrefs),
        )
        for page_id, (url, hrefs) in enumerate(links.items())
    ]


def test_crawl_matches_bfs_on_multi_host_graph_with_cycles(spark):
    rng = Random(0)
    paths = ["", "a/", "b/", "é/", "a/a/", "a/b/", "b/a/", "a/a/b/", "a/pub/", "b/b/b/"]
    urls = [f"https://{host}.org/pub/{path}" for host in "xyz" for path in paths]
    hrefs = [
        "a/",
        "b/",
        "é/",
        "../",
        "./",
        "../b/",
        "/pub/a/a/",
        "//y.org/pub/b/a/",
        "nowhere/",
    ]
    links = {url: rng.choices([*hrefs, rng.choice(urls)], k=4) for url in urls}
    assert_same_rows(
        crawl(make_df(spark, make_index_pages(links), "index_pages"), "/pub/"),
        breadth_first_search(links),
    )


def test_crawl_fully_traverses_deep_link_chain(spark):
    links = {"https://x.org/pub/" + "d/" * depth: ["d/", "../"] for depth in range(11)}
    assert_same_rows(
        crawl(make_df(spark, make_index_pages(links), "index_pages"), "/pub/"),
        breadth_first_search(links),
    )


def test_crawl_uses_links_from_latest_successful_fetch(spark):
    root = "https://x.org/pub/"
    pages = [
        (1, root, at_minute(0), 200, '<a href="old/">'),
        (2, root, at_minute(1), 200, '<a href="new/"><a href="file">'),
        (3, root, at_minute(2), 503, '<a href="old/">'),
        (4, root + "old/", at_minute(0), None, None),
        (5, root + "new/", at_minute(0), None, None),
        (6, root + "file", at_minute(0), None, None),
    ]
    assert_same_rows(
        crawl(make_df(spark, pages, "index_pages"), "/pub/"),
        [
            (root, 0, None),
            (root + "new/", 1, root),
            (root + "old/", None, None),
            (root + "file", None, None),
        ],
    )
