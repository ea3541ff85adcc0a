"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate or output columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "place",
    "key",
    "size",
    "origin",
    "copies",
    "kept",
    "keep_id",
    "text_sha256",
    "shard",
    "score",
    "spans",
    "component",
    "bucket",
    "length",
    "features",
    "host",
    "verdict",
    "a.b",
)


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows_with_source, 3), SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlé", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, duplicates and null metadata."""
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\r\n ", "books"),
        (9004, random_text(9004, 30_000), "books"),
        (
            9005,
            "Twice the very same row, with 😀 and a no-break\u00a0space in the midst of it",
            None,
        ),
        (
            9005,
            "Twice the very same row, with 😀 and a no-break\u00a0space in the midst of it",
            None,
        ),
        (None, random_text(9006, 40), "web"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
