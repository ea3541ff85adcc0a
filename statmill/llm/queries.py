"""Queries that run the corpus operators with production settings on a data directory's tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.llm.arrays import array_sum
from statmill.llm.collocations import mine_collocations
from statmill.llm.corpus import document_id, read_corpus_table
from statmill.llm.exact_dedup import mark_exact_duplicates
from statmill.llm.licenses import scan_licenses
from statmill.llm.mixing import Mixture, mix_report
from statmill.llm.near_dedup import Similarity, near_duplicate_classes
from statmill.llm.packing import pack_pieces
from statmill.llm.pii import BASE_KINDS, find_personal_data, train_pii_model
from statmill.llm.pii_examples import generate_synthetic_examples
from statmill.llm.substring_dedup import remove_repeated_passages
from statmill.llm.token_files import read_token_files, write_token_files
from statmill.llm.tokens import tokenize_pieces
from statmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from statmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_urls,
    train_url_model,
)
from statmill.storage.scratch import new_intermediate_path

SEQUENCE_TOKENS = 2048
TOKEN_FILE_END_ID = 2
# A tokenization-only job has enough memory for a large cache; the pipeline's executors do not.
_MAX_CACHED_WORDS = 1_500_000
MIXTURE = Mixture(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in a 2048-token sequence and a checksum of its token ids."""
    documents_df = _read_documents(spark, data_dir)
    pieces_df = tokenize_pieces(
        documents_df, SEQUENCE_TOKENS, cached_words=_MAX_CACHED_WORDS
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 bytes that appear in an earlier document.

    Returns per-document removal statistics and a digest of the remaining text.
    """
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=50
    )
    removed_bytes = array_sum(
        F.transform("spans", lambda span: span["end"] - span["start"])
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span digest and serialized spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    documents_df = _read_documents(spark, data_dir)
    pii_df = find_personal_data(
        documents_df, train_pii_model(generate_synthetic_examples(documents_df))
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standard license notices in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL rules or a tree model trained on the crawl's URLs."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages_df, URL_RULES, train_url_model(label_urls(pages_df, URL_RULES))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), Similarity(shingle_words=4)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, ignoring whitespace differences."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture 1.5 times the corpus size."""
    return mix_report(
        _read_documents(spark, data_dir), replace(MIXTURE, split_last=True)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    documents_df = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        documents_df, toxicity_model(spark, documents_df, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations of two to four words for each language."""
    return mine_collocations(_read_documents(spark, data_dir))


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and checksum each document's ids."""
    output_dir = output_dir or new_intermediate_path(spark)
    write_token_files(_read_documents(spark, data_dir), output_dir, TOKEN_FILE_END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on 80% of the labels, holding out the rest for evaluation."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return train_toxicity_model(documents, labels_df.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(document_id().cast("string")) % 5 == 0, F.lit(False))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
