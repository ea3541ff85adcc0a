"""Extract links from HTML pages.

A single regex scans the page tag by tag to avoid matching text that only looks like a link. It
does not backtrack, so it runs in linear time and constant stack space even on very large or
malformed pages.
"""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML whitespace, listed explicitly because Java matches literal characters faster than \s.
_SPACE = r" \t\n\f\r"
_TAG_NAME_END = rf"(?![^{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_ATTRIBUTE_SEPARATOR = rf"[{_SPACE}/]+"
_ATTRIBUTE = (
    rf"""[^>][^{_SPACE}/>=]*(?:{_EQUALS}(?:"[^"]*"?|'[^']*'?|[^{_SPACE}>]*))?"""
)
_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}|{_ATTRIBUTE})*+"
_HREF = rf"(?i:href)(?![^{_SPACE}/>=])"

# Matches non-link content following a '<'.
_NON_LINK_MARKUP = "|".join(
    [
        r"!--(?:-?>|.*?(?:--!?>|\z))",
        *(
            rf"(?i:{tag}){_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</(?i:{tag}){_TAG_NAME_END}|\z)"
            for tag in ("script", "style")
        ),
        rf"[aA]{_TAG_NAME_END}(?:{_ATTRIBUTE_SEPARATOR}|(?!{_HREF}){_ATTRIBUTE})*+>",
        rf"(?![aA]{_TAG_NAME_END})[a-zA-Z](?>[^{_SPACE}/>]*){_ATTRIBUTES}",
        r"(?![a-zA-Z])",
    ]
)
# The only capturing group holds the unquoted href. If href is repeated, the last value is used.
_HREF_ATTRIBUTE = (
    rf"""{_HREF}(?:{_EQUALS}["']?((?<=")[^"]*|(?<=')[^']*|[^{_SPACE}>]*)["']?)?"""
)
_NEXT_LINK = rf"(?s)\G(?:[^<]+|<(?:{_NON_LINK_MARKUP}))*+<[aA](?:{_ATTRIBUTE_SEPARATOR}|{_HREF_ATTRIBUTE}|{_ATTRIBUTE})*+>"

# A name followed by '=' is a query string parameter, not an entity.
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+(?!=);?)"
# HTML5 named entities as a single string, which is far cheaper to plan than a map literal.
_NAMED_ENTITIES = "".join(f" &{name} {text}" for name, text in html5.items())
# Numeric entities from 128 to 159 map to Windows-1252 characters.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def anchor_hrefs(html: Column) -> Column:
    """Extract all anchor hrefs in document order, with HTML entities decoded.

    Ignores anchors inside comments, scripts and styles, as well as a truncated tag at the end of
    the page. Returns null for null input.
    """
    return F.transform(
        F.regexp_extract_all(html, F.lit(_NEXT_LINK), 1), decode_entities
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value, without double-decoding."""
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY, 1)
    decoded = F.when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
        entity != "", _decode_named_entity(entity)
    )
    return F.coalesce(F.concat(decoded, F.substr(piece, F.length(entity) + 2)), piece)


def _decode_named_entity(name: Column) -> Column:
    key = F.concat(F.lit(" &"), name, F.lit(" "))
    after_key = F.get(F.split(F.lit(_NAMED_ENTITIES), key, 2), 1)
    # Nearly every entity in a link is &amp;, so skip the table lookup for that case.
    return F.when(name == "amp;", "&").otherwise(F.substring_index(after_key, " ", 1))


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, r"#[xX]?0*([0-9a-fA-F]+)", 1)
    hex_digits = F.when(F.length(digits) > 7, "0").otherwise(
        F.when(entity.rlike("[xX]"), digits).otherwise(F.conv(digits, 10, 16))
    )
    code_point = F.lpad(hex_digits, 8, "0")
    is_valid = code_point.rlike(r"(?i)\A(?!0{8}|0000D[89A-F])00(?:0.|10)")
    character = F.decode(
        F.unhex(F.when(is_valid, code_point).otherwise("0000FFFD")), "UTF-32"
    )
    return F.translate(
        character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
