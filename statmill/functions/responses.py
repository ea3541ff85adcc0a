"""Validate HTTP responses and parse JSON bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_ok(status: Column) -> Column:
    """Check whether the HTTP status code is present and below 400. Never returns null."""
    return F.coalesce(status < 400, F.lit(False))


def is_downloaded(status: Column, content: Column) -> Column:
    """Check whether a download succeeded. An empty file is a success; a null body is not."""
    return is_ok(status) & content.isNotNull()


def is_complete_json(body: Column) -> Column:
    """Check that the body is one complete JSON value with no trailing data. Never returns null.

    Spark's JSON parsers stop after the first value, so the body is wrapped in an array with its
    checksum as the second element. The parser only reaches the checksum if the body is complete.
    """
    elements = F.from_json(_wrap_with_checksum(body), "array<string>", _STRICT_JSON)
    return F.get(elements, 1).eqNullSafe(_body_checksum(body)) & body.isNotNull()


def parse_with_checksum(body: Column) -> Column:
    """Parse the body and its checksum into a reusable variant. See `is_complete_json`."""
    return F.try_parse_json(_wrap_with_checksum(body))


def is_whole(parsed: Column, body: Column) -> Column:
    """Apply the `is_complete_json` check to the output of `parse_with_checksum(body)`."""
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_body_checksum(body))


def extract_data_array(parsed: Column) -> Column:
    """Extract the `data` array from the output of `parse_with_checksum`, or null if absent."""
    return F.try_variant_get(parsed, "$[0].data", "array<variant>")


def object_or_null(value: Column) -> Column:
    """Return the variant if it is a JSON object, else null. Only objects can be cast to structs."""
    return F.when(
        F.try_variant_get(value, "$", "struct<any: variant>").isNotNull(), value
    )


def is_valid_response(status: Column, body: Column) -> Column:
    """Check that an API response has the OK status and complete JSON needed to replace a snapshot."""
    return is_ok(status) & is_complete_json(body)


def one_line_json(body: Column) -> Column:
    """Collapse valid JSON to one line. This is safe as JSON strings cannot hold raw line breaks."""
    return F.trim(F.regexp_replace(body, r"[\r\n]\s*", " "))


def parse_data_elements(body: Column) -> Column:
    """Return the elements of the top-level `data` array as JSON strings, or null if absent."""
    return F.from_json(body, "data array<string>", _STRICT_JSON)["data"]


def parse_data_objects(body: Column) -> Column:
    """Like `parse_data_elements`, but replace non-object elements with null.

    String elements lose their quotes when parsed as text and can look like objects, so the variant
    type is used to tell them apart.
    """

    def keep_if_object(text: Column, value: Column) -> Column:
        return F.when(
            text.startswith("{") & ~F.schema_of_variant(value).eqNullSafe("STRING"),
            text,
        )

    variants = F.from_json(body, "data array<variant>", _STRICT_JSON)["data"]
    return F.zip_with(
        parse_data_elements(body), F.coalesce(variants, F.array()), keep_if_object
    )


def parse_data_records(body: Column, schema: str) -> Column:
    """Parse the `data` array into structs, given a DDL schema of string or variant fields.

    A single non-object element makes the whole array parse as null. Only those responses fall back
    to a second, per-element parse.
    """
    records = F.from_json(body, f"data array<struct<{schema}>>", _STRICT_JSON)["data"]
    fallback_records = F.transform(
        parse_data_objects(body), lambda text: F.from_json(text, schema)
    )
    return F.coalesce(records, fallback_records)


def _body_checksum(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _wrap_with_checksum(body: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit(',"'), _body_checksum(body), F.lit('"]'))
