"""Extract file names, build download URLs and resolve links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmill.functions.markup import anchor_hrefs

# RFC 3986, appendix B. Groups include their delimiters, so an empty group means the part is absent.
_URL_PARTS = r"(?s)\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_SCHEME, _AUTHORITY, _PATH, _QUERY, _FRAGMENT = range(1, 6)


def link_filename(href: Column) -> Column:
    """Extract the file name from a link: the text after the last '/', up to the next '?'."""
    return F.substring_index(F.substring_index(href, "/", -1), "?", 1)


def linked_file_names(html: Column) -> Column:
    """Extract the linked file names from an index page, keeping duplicates.

    Only names containing a dot count as files, which excludes parent, sort and directory links.
    """
    names = F.transform(anchor_hrefs(html), link_filename)
    return F.filter(names, lambda name: name.contains("."))


def file_url(dir_url: Column, name: Column) -> Column:
    """Build a listed file's download URL from its directory URL, ignoring the original href."""
    return F.concat(dir_url, name)


def url_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    return F.lower(
        F.regexp_replace(
            _extract_url_part(url, _AUTHORITY), r"\A//(.*@)?|:[0-9]*\z", ""
        )
    )


def url_path(url: Column) -> Column:
    """Return the URL path, excluding the host, query and fragment."""
    return _extract_url_part(url, _PATH)


def resolve_link(base: Column, href: Column) -> Column:
    """Resolve a link against a base URL according to RFC 3986."""
    has_scheme = _extract_url_part(href, _SCHEME) != ""
    has_origin = has_scheme | href.startswith("//")
    path = _extract_url_part(href, _PATH)
    query = _extract_url_part(href, _QUERY)
    is_same_document = ~has_origin & (path == "")
    base_dir = F.regexp_replace(url_path(base), r"/?[^/]*\z", "")
    merged_path = (
        F.when(has_origin | path.startswith("/"), path)
        .when(is_same_document, url_path(base))
        .otherwise(F.concat(base_dir, F.lit("/"), path))
    )
    return F.concat(
        _extract_url_part(F.when(has_scheme, href).otherwise(base), _SCHEME),
        _extract_url_part(F.when(has_origin, href).otherwise(base), _AUTHORITY),
        F.transform(F.array(merged_path), _remove_dot_segments)[0],
        F.when(
            is_same_document & (query == ""), _extract_url_part(base, _QUERY)
        ).otherwise(query),
        _extract_url_part(href, _FRAGMENT),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS, group)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so append a trailing '/'.
    padded = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    normalized = F.aggregate(
        F.split(F.substr(padded, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.startswith("/"), normalized).otherwise(path)
