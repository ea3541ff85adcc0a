"""Parsing and auditing of tab-separated time-series files stored in a `content` column.

Each file is parsed using its own header, so files with reordered, missing or extra columns can be
loaded together. Small files are parsed without a shuffle. Large files are split into line-aligned
byte ranges, which are shuffled and then decoded in parallel.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from statmill import settings
from statmill.functions.cells import cast_double, is_invalid_number
from statmill.functions.lines import line_ranges

# The publisher's naming convention for time-series files and for each directory's current file.
DATA_FILE_MARKER = ".data."
CURRENT_FILE_SUFFIX = ".data.0.Current"

REQUIRED_COLUMNS = ("series_id", "year", "period", "value")
SERIES_COLUMNS = (*REQUIRED_COLUMNS, "footnote_codes")

_NON_BLANK_PATTERN = r"(?U)\S"
# Matches the first non-blank line. Both CR and LF are line terminators.
_HEADER_LINE_PATTERN = r"(?U)(?<![^\r\n])[^\S\r\n]*+\S[^\r\n]*+"
_HEADER_BYTES = 4096
_SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Filter the landed files to time-series data files."""
    return files_df.filter(F.col("name").contains(DATA_FILE_MARKER))


def filter_current_files(files_df: DataFrame) -> DataFrame:
    """Keep only the current time-series file of each directory."""
    return files_df.filter(F.col("name").endswith(CURRENT_FILE_SUFFIX))


def split_files(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each file into trimmed `header` names and the non-blank `lines` after the header.

    A large file (by `n_bytes`) produces several rows, distributed across partitions. `n_before`
    is the number of the file's data lines that precede each row's `lines`.
    """
    return _split_small(files_df, keys).unionByName(_split_large(files_df, keys))


def split_in_passes(files_df: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the output of `split_files` in passes, for content that is expensive to read.

    Write each DataFrame before requesting the next. The first pass scans the files once, splits
    the small ones and counts the large ones. A second pass runs only if there are large files,
    and skips the small ones when `n_bytes` is a stored column.
    """
    metrics = Observation()
    yield _split_small(
        files_df.observe(metrics, F.count_if(_is_large(files_df)).alias("n_large")),
        keys,
    )
    if metrics.get.get("n_large", True):
        yield _split_large(files_df, keys)


def has_value_column() -> Column:
    """Check whether the header of a `split_files` row contains a `value` column."""
    return F.coalesce(F.array_contains("header", "value"), F.lit(False))


def parse_lines(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse each line from `split_files` into a cleaned row, with a 1-based `row_no` per file.

    Each series column is read from the first matching header name; `other_columns` holds the
    remaining columns as strings. Lines whose field count differs from the header's are kept, with
    `is_corrupt` set and the original text in `raw_line`.
    """
    index_columns = {name: f"_{name}_at" for name in SERIES_COLUMNS}
    indexed_df = split_df.select(
        *keys,
        *(_column_index(name).alias(alias) for name, alias in index_columns.items()),
        F.size("header").alias("n_expected"),
        _extra_columns().alias("_others"),
        "n_before",
        "lines",
    )
    # Use an outer explode: with an inner one, Spark would parse each file again just to filter.
    lines_df = (
        indexed_df.select("*", F.posexplode_outer("lines").alias("_index", "_line"))
        .filter(F.col("_index").isNotNull())
        .withColumn("_fields", _fields(F.col("_line")))
    )
    fields = {
        name: _get_field(F.col("_fields"), F.col(alias))
        for name, alias in index_columns.items()
    }
    fields["value"] = cast_double(fields["value"])
    is_corrupt = F.size("_fields") != F.col("n_expected")
    other_columns = F.transform(
        "_others",
        lambda column: F.struct(
            column["name"].alias("name"),
            _get_field(F.col("_fields"), column["place"]).alias("text"),
        ),
    )
    return lines_df.select(
        *keys,
        (F.col("n_before") + F.col("_index") + 1).cast("bigint").alias("row_no"),
        *(field.alias(name) for name, field in fields.items()),
        is_corrupt.alias("is_corrupt"),
        F.size("_fields").alias("n_fields"),
        "n_expected",
        F.when(is_corrupt, F.col("_line")).alias("raw_line"),
        other_columns.alias("other_columns"),
    )


def audit_files(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, malformed lines and unparseable values for each file from `split_files`.

    `warning` holds the file's most severe issue, if any.
    """
    lines_df = split_df.select(
        *keys,
        F.coalesce(F.array_size("header"), F.lit(0)).alias("n_columns"),
        has_value_column().alias("has_value"),
        _column_index("value").alias("_value_at"),
        F.explode_outer("lines").alias("_line"),
    ).withColumn("_fields", _fields(F.col("_line")))
    value = _get_field(F.col("_fields"), F.col("_value_at"))
    counts_df = lines_df.groupBy(*keys, "n_columns", "has_value").agg(
        F.count("_line").alias("n_rows"),
        F.count_if(F.array_size("_fields") != F.col("n_columns")).alias("n_corrupt"),
        F.count_if(is_invalid_number(value)).alias("n_unreadable"),
    )
    warning = (
        F.when(F.col("n_rows") == 0, "no_rows")
        .when(~F.col("has_value"), "no_value_column")
        .when(F.col("n_corrupt") > 0, "corrupt_rows")
    )
    return counts_df.withColumn("warning", warning)


def summarize_header_layouts(files_df: DataFrame) -> DataFrame:
    """Summarize each distinct cleaned header, to detect schema drift and duplicate column names."""
    headers_df = files_df.groupBy(_header_line().alias("header")).agg(
        F.count("*").alias("n_files")
    )
    raw_names = _fields(F.col("header"))
    cleaned_df = headers_df.withColumn(
        "names",
        F.transform(
            raw_names,
            lambda n: F.regexp_replace(n, _SURROUNDING_WHITESPACE_PATTERN, ""),
        ),
    )
    names = F.coalesce("names", F.array().cast("array<string>"))
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), names)
    n_renamed = F.when(F.col("names") != raw_names, F.col("n_files")).otherwise(0)
    return cleaned_df.groupBy(F.array_join("names", "|").alias("layout")).agg(
        F.sum("n_files").alias("n_files"),
        F.sum(n_renamed).alias("n_renamed"),
        F.max(F.size(F.array_distinct(names)) < F.size(names)).alias("has_collision"),
        F.max(F.array_join(missing_columns, ",")).alias("missing_columns"),
    )


def _is_large(files_df: DataFrame) -> Column:
    return F.col("n_bytes") > settings.max_file_bytes(files_df.sparkSession)


def _split_small(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    lines = F.col("lines")
    return (
        files_df.filter(~_is_large(files_df))
        .select(*keys, _non_blank_lines().alias("lines"))
        .select(
            *keys,
            _parse_header_names(F.get(lines, 0)).alias("header"),
            F.slice(lines, 2, F.size(lines)).alias("lines"),
            F.lit(0).cast("bigint").alias("n_before"),
        )
    )


def _split_large(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split large files into line-aligned byte ranges and decode them in parallel.

    Only each range's line count and first line are shuffled into the per-file window.
    """
    range_key = [*keys, "range_no"]
    n_bytes = max(settings.max_file_bytes(files_df.sparkSession), 1)
    exploded_ranges = F.posexplode(line_ranges(F.col("content"), n_bytes)).alias(
        "range_no", "content"
    )
    ranges_df = (
        files_df.filter(_is_large(files_df))
        .select(*keys, exploded_ranges)
        .repartition(*range_key)
    )
    counts_df = ranges_df.withColumn("lines", _non_blank_lines()).select(
        *range_key,
        F.size("lines").alias("n_lines"),
        F.get("lines", 0).alias("first_line"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("range_no")
    file_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = counts_df.select(
        *range_key,
        "n_lines",
        (F.sum("n_lines").over(cumulative_window) - F.col("n_lines")).alias(
            "n_earlier"
        ),
        F.sum("n_lines").over(file_window).alias("n_in_file"),
        F.first("first_line", ignorenulls=True).over(file_window).alias("header_line"),
    )
    n_header_lines = (F.col("n_earlier") == 0).cast("int")
    is_empty_file_placeholder = (F.col("n_in_file") <= 1) & (F.col("range_no") == 0)
    filtered_offsets_df = offsets_df.filter(
        (F.col("n_lines") > n_header_lines) | is_empty_file_placeholder
    )
    return ranges_df.join(filtered_offsets_df.hint("merge"), range_key).select(
        *keys,
        _parse_header_names(F.col("header_line")).alias("header"),
        F.slice(_non_blank_lines(), n_header_lines + 1, F.col("n_lines")).alias(
            "lines"
        ),
        F.greatest(F.col("n_earlier") - 1, F.lit(0)).alias("n_before"),
    )


def _non_blank_lines() -> Column:
    all_lines = F.split(
        F.replace(_decode_utf8(F.col("content")), F.lit("\r"), F.lit("\n")), "\n"
    )
    return F.filter(all_lines, lambda line: line.rlike(_NON_BLANK_PATTERN))


def _parse_header_names(header_line: Column) -> Column:
    return F.transform(_fields(header_line), lambda name: F.trim(name))


def _header_line() -> Column:
    """Extract the first non-blank line, decoding the whole file only if its prefix is not enough."""
    prefix = _decode_utf8(F.substring("content", 1, _HEADER_BYTES))
    prefix_match = F.regexp_extract(prefix, _HEADER_LINE_PATTERN + r"(?=[\r\n])", 0)
    fallback_match = F.regexp_extract(
        _decode_utf8(F.col("content")), _HEADER_LINE_PATTERN, 0
    )
    return F.nullif(
        F.when(prefix_match != "", prefix_match).otherwise(fallback_match), F.lit("")
    )


def _decode_utf8(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def _fields(line: Column) -> Column:
    return F.split(line, "\t")


def _column_index(name: str) -> Column:
    """Return the 0-based index of the first `name` in the header, or -1 (no field) if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def _extra_columns() -> Column:
    columns = F.transform(
        "header", lambda name, index: F.struct(name.alias("name"), index.alias("place"))
    )
    return F.filter(
        columns, lambda c: ~c["place"].isin(*map(_column_index, SERIES_COLUMNS))
    )


def _get_field(fields: Column, index: Column) -> Column:
    return F.nullif(F.trim(F.get(fields, index)), F.lit(""))
