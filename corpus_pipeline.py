"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input schema. Every stage returns an empty DataFrame for empty input, and
text is never truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession

from statmill.llm.corpus import read_corpus_table
from statmill.llm.exact_dedup import drop_exact_duplicates
from statmill.llm.mixing import mix_documents
from statmill.llm.near_dedup import drop_near_duplicates
from statmill.llm.packing import pack_documents
from statmill.llm.queries import MIXTURE, SEQUENCE_TOKENS, toxicity_model
from statmill.llm.toxicity import drop_toxic
from statmill.storage.scratch import scratch_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table in `sf_dir`.

    Null text is treated as empty, and duplicate rows are kept or dropped together. A score of
    exactly 0.5 counts as toxic.
    """
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including null and empty text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all documents with no words.

    Documents match when their five-word shingles are at least 80% similar. Rows that share an id
    are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, preserving its id.

    Documents with no words are dropped, and none are truncated. Duplicate rows tie in the sampling
    order and are sampled together. A null source is treated as a separate source.
    """
    return mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Repeats are packed separately."""
    return pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate Parquet tables to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = STAGES
    with scratch_steps(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result outlives the intermediate tables.
        return pack_stage(spark, docs, sf_dir)
