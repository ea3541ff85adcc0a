"""Corpus table access and document conventions shared by all operators."""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.sources.tables import table_path

# Word separators, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def document_id(column: str = "doc_id") -> Column:
    return F.col(column).cast("bigint")


def document_text(column: str = "text") -> Column:
    """Return the full text, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and non-null, valid UTF-8 `text` as input for Python workers."""
    use_small_batches(documents.sparkSession)
    text = F.make_valid_utf8(document_text())
    return documents.select(document_id().alias("doc_id"), text.alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    The JVM and Python both buffer each batch off-heap, and Spark's default is 64 MB. The setting
    must remain in effect because returned DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
