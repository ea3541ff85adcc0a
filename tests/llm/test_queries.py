"""Test the corpus queries against the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from statmill.llm import queries, sql
from statmill.llm.pii import BASE_KINDS
from tests.llm.corpora import sort_rows, collect_sorted
from tests.llm.test_pii import reference_spans
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def read_texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query, select",
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.collocations, sql.COLLOCATIONS_SQL),
    ],
    ids=["exact", "near", "collocations"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, select):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, sample_dir), connection.sql(select).to_arrow_table()
        )


def test_detects_licenses_in_documents_with_license_keywords(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = documents.filter(
        documents.text.rlike("(?i)licensed|license|rights reserved")
    )
    result_df = queries.document_licenses(spark, sample_dir).filter(
        "size(licenses) > 0"
    )
    assert_same_rows(result_df.select("doc_id"), expected_df.select("doc_id").toArrow())


def test_packed_piece_checksums_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for doc_id, text in read_texts(small_dir).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(ids), 2048)
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048])) for start in starts
        ]
    pieces = queries.packed_pieces(spark, small_dir)
    assert collect_sorted(pieces, "doc_id", "start", "ids_crc32") == sort_rows(expected)


def test_repeated_passages_matches_brute_force_dedup(spark, small_dir):
    seen_windows, expected = set(), []
    for doc_id, text in read_texts(small_dir).items():
        data = text.encode()
        windows = [data[offset : offset + 50] for offset in range(len(data) - 49)]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[offset : offset + 50] = b"x" * 50
        seen_windows.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        counts = (
            len(data),
            len(data) - len(retained_bytes),
            len(re.findall(b"x+", removal_mask)),
        )
        expected.append((doc_id, *counts, hashlib.sha256(retained_bytes).hexdigest()))
    assert sort_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sort_rows(expected)


def test_base_span_counts_and_digests_match_reference(spark, sample_dir):
    texts, expected = read_texts(sample_dir), []
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        counts = Counter(kind for _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc_id, *(counts[kind] for kind in BASE_KINDS), digest))
    results = queries.personal_data(spark, sample_dir).collect()
    assert sort_rows(row[:6] for row in results) == sort_rows(expected)
    ids_with_secrets = {
        doc_id for doc_id, text in texts.items() if re.search('(?i)token = "', text)
    }
    assert (
        {row.doc_id for row in results if "secret" in row.spans}
        == ids_with_secrets
        != set()
    )


def test_source_mix_meets_targets_for_small_balanced_sources(spark, small_dir):
    totals = (
        queries.source_mix(spark, small_dir)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert len(totals) > 10 and all(
        abs(sampled - target) <= 0.5 for _, target, sampled in totals
    )
