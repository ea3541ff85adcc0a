"""Tests for HTML link extraction, file name parsing and URL resolution."""

from html.parser import HTMLParser
from urllib.parse import urljoin

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmill.functions.markup import anchor_hrefs, decode_entities
from statmill.functions.urls import linked_file_names, resolve_link
from tests.support import apply

HREFS = {
    "<A HREF='a.txt'>": ["a.txt"],
    "<a class=f\nhref = a.txt?v=2 id=1>": ["a.txt?v=2"],
    '<a title="1 > 0" href=" a b ">': [" a b "],
    '<a title=\'href="no"\' href="it\'s">': ["it's"],
    '<a title="x"href="a"/>': ["a"],
    '<a/href="a">': ["a"],
    '<a href=""><a href><a href=>': ["", "", ""],
    '<a href="a"><a href="a">': ["a", "a"],
    '<a href="first" href="last">': ["last"],
    '<a href="a<b">1 < 2 <a href="c">': ["a<b", "c"],
    '<a name="top"><a data-href="x" hreflang="en"><a href="a">': ["a"],
    '<abbr href="x"><area href="x"><link href="x">': [],
    "<img alt='<a href=\"x\">'>": [],
    '<!-- <a href="x"> --><a href="a"><!-- <a href="x">': ["a"],
    '<!--><a href="a">': ["a"],
    '<SCRIPT>"<!--<a href=x>"</Script ><a href="a">': ["a"],
    '<!-- <script> --><a href="a"><style>a[href="x"] <a href=x></style>': ["a"],
    '<scripted><a href="a"><script src=s.js><a href="x">': ["a"],
    '<a href="a"><a href="cut off': ["a"],
    "": [],
    None: None,
}

FILE_NAMES = {
    "/pub/x/obs.0.Current": "obs.0.Current",
    "obs.txt?v=2": "obs.txt",
    "a&amp;b.txt": "a&b.txt",
    "a%20b.txt#top": "a%20b.txt#top",
    "https://example.org": "example.org",
    "mailto:help@example.org": "mailto:help@example.org",
    "..": "..",
    "obs.txt?p=/q/z": None,
    "../": None,
    "?C=N;O=A": None,
    "old.v1/": None,
    "NOTES": None,
}

ENTITIES = {
    "a&amp;b&lt;&eacute;&Eacute;": "a&b<éÉ",
    "&amp;amp;": "&amp;",
    "&#38;&#x26;&#X1F600;&#0065": "&&\U0001f600A",
    "&#0;&#xD800;&#99999999999;": "�" * 3,
    "&#128;": "€",
    "?a=1&copy=2&amp=3": "?a=1&copy=2&amp=3",
    "&copy &nosuch; & &;&": "© &nosuch; & &;&",
}


class AnchorCollector(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.hrefs = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.hrefs.append(dict(attrs)["href"] or "")


def joined_strings(elements, **size_kwargs):
    return st.lists(elements, **size_kwargs).map("".join)


href_fragments = st.sampled_from(["a", "é", ".", "/", "?", "&amp;", "&#47;"])
unquoted_values = joined_strings(href_fragments, min_size=1, max_size=4)
quoted_values = joined_strings(
    unquoted_values | st.sampled_from([" ", ">", "=", "<a href=x>", "<!--"]), max_size=3
)
attributes = st.builds(
    "{}{}{}".format,
    st.sampled_from([" ", "\n", "\t "]),
    st.sampled_from(["href", "HREF", "data-href", "title"]),
    st.one_of(
        quoted_values.map('="{}"'.format),
        quoted_values.map(" = '{}'".format),
        unquoted_values.map("={}".format),
    ),
)
tags = st.builds(
    "<{}{}>".format,
    st.sampled_from(["a", "A", "abbr", "p"]),
    joined_strings(attributes, max_size=3),
)
hidden_tags = st.builds(
    str.format,
    st.sampled_from(["<!--{}-->", "<script>{}</script>", "<STYLE>{}</style>"]),
    tags,
)
html_pages = joined_strings(
    tags | hidden_tags | st.sampled_from(["</a>", "text", " 1 < 2 "]), max_size=6
)


def test_anchor_hrefs(spark):
    assert dict(zip(HREFS, apply(spark, anchor_hrefs, HREFS))) == HREFS


@given(st.lists(html_pages, min_size=20, max_size=30))
def test_anchor_hrefs_match_stdlib_html_parser(spark, pages):
    assert apply(spark, anchor_hrefs, pages) == [
        AnchorCollector(html).hrefs for html in pages
    ]


def test_anchor_hrefs_handles_large_and_malformed_pages(spark):
    last_anchor = '<a href="last">'
    pages = [
        "<p>text</p>" * 200_000 + last_anchor,
        "<a" + " x=1" * 200_000 + ' href="last">',
        "<!--" + "-" * 1_000_000 + "-->" + last_anchor,
        "<" * 500_000 + last_anchor,
        last_anchor + "<a " * 200_000,
    ]
    assert apply(spark, anchor_hrefs, pages) == [["last"]] * len(pages)


def test_entities_are_decoded_once(spark):
    assert dict(zip(ENTITIES, apply(spark, decode_entities, ENTITIES))) == ENTITIES


def test_linked_file_names(spark):
    actual = apply(
        spark, linked_file_names, [f'<a href="{href}">' for href in FILE_NAMES]
    )
    assert actual == [[name] if name else [] for name in FILE_NAMES.values()]


def test_resolve_link_matches_urljoin(spark):
    base_url = "http://a/b/c/d;p?q"
    hrefs = [
        "g:h",
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y/../",
        "#s",
        "",
        ".",
        "./",
        "..",
    ]
    hrefs += [
        "../",
        "../g",
        "../..",
        "../../../../g/",
        "/./g",
        "/../g",
        "g.",
        "..g",
        "./../g",
    ]
    hrefs += ["g/../h/"]
    resolved = apply(spark, lambda href: resolve_link(F.lit(base_url), href), hrefs)
    assert resolved == [urljoin(base_url, href) for href in hrefs]
