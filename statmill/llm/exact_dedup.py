"""Exact deduplication that avoids skew by keeping the largest duplicate groups out of the shuffle.

A Misra-Gries summary finds candidate frequent digests, and an exact count verifies them and picks
the id to keep for each. The result is broadcast, so their duplicates are resolved map-side. Only
the remaining rows are shuffled, and no digest among them exceeds a `support` fraction of the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.llm.corpus import ASCII_WHITESPACE, document_id, document_text
from statmill.storage.scratch import materialize, scratch_steps

# The minimum support (fraction of rows) that Spark's Misra-Gries implementation accepts.
DEFAULT_SUPPORT = 1e-4


def text_digest(text: Column) -> Column:
    """Return the text's hex SHA-256 after collapsing each run of ASCII whitespace to one space."""
    # Single spaces are already normalized, so skipping them avoids most replacements.
    whitespace_pattern = rf"[{ASCII_WHITESPACE}](?:[{ASCII_WHITESPACE}]++|(?<!\x20))"
    return F.sha2(F.regexp_replace(text, whitespace_pattern, " "), 256)


def mark_exact_duplicates(
    documents: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts are duplicates if their `text_digest` matches, with null treated as empty. Exactly one
    row per group is kept, even if rows are identical: one with the smallest doc_id, nulls last.
    Empty input returns no rows, and other columns are ignored. Very long texts are hashed
    map-side in linear time.
    """
    digests = materialize(_compute_digests(documents))
    joined = _join_frequent_duplicates(
        digests, find_frequent_duplicates(digests, support)
    )
    known_duplicates = joined.filter(_is_known_duplicate()).withColumn(
        "kept", F.lit(False)
    )
    digest_window = Window.partitionBy("text_sha256")
    shuffled = joined.filter(~_is_known_duplicate()).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.coalesce("group_size", F.count("*").over(digest_window)),
            "kept": _row_number_in_group() == 1,
        }
    )
    marked = known_duplicates.unionByName(shuffled)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all columns unchanged."""
    with scratch_steps(documents.sparkSession) as checkpoint:
        frequent_duplicates = find_frequent_duplicates(
            checkpoint(_compute_digests(documents)), support
        )
    digests = _compute_digests(documents, F.struct("*").alias("row"))
    remaining = _join_frequent_duplicates(digests, frequent_duplicates).filter(
        ~_is_known_duplicate()
    )
    # Break ties on text so the choice among rows with the same id is deterministic.
    row_number = _row_number_in_group(document_text("row.text"))
    return remaining.withColumn("place", row_number).filter("place = 1").select("row.*")


def find_frequent_duplicates(digests: DataFrame, support: float) -> DataFrame:
    """Return text_sha256, keep_id and group_size for frequent-item candidates with duplicates.

    Every digest in more than a `support` fraction of the rows is a candidate. There are at most
    1 / `support` candidates, so both they and the result are small enough to broadcast.
    """
    summary = digests.stat.freqItems(["text_sha256"], support)
    candidates = summary.select(F.explode(summary.columns[0]).alias("text_sha256"))
    group_stats = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(group_stats.filter("group_size > 1"))


def _compute_digests(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    digest = text_digest(document_text()).alias("text_sha256")
    return documents.select(document_id().alias("doc_id"), digest, *extra_cols)


def _join_frequent_duplicates(
    digests: DataFrame, frequent_duplicates: DataFrame
) -> DataFrame:
    return digests.join(F.broadcast(frequent_duplicates), "text_sha256", "left")


def _is_known_duplicate() -> Column:
    return F.col("keep_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keep_id"))


def _row_number_in_group(*tie_breakers: Column) -> Column:
    order = [F.col("doc_id").asc_nulls_last(), *tie_breakers]
    return F.row_number().over(Window.partitionBy("text_sha256").orderBy(*order))
