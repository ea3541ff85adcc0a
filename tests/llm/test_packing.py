import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from statmill.llm import patterns
from statmill.llm.packing import assemble_sequences, pack_documents, pack_pieces
from statmill.llm.tokens import tokenize_pieces
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_and_are_packed_contiguously(spark, name):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    rows = [(n, random_text(n, n * 7 % 90)) for n in range(120)] + edge_case_rows()
    rows += [
        (
            200,
            "It's 12 O'CLOCK,\x0bΟΔΟΣ <|endoftext|>x J\u030c \u0301e\u2003\x1c\x85日本",
        ),
        (201, "a " * 127),
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_corpus(spark, rows)), 128, tokenizer_path
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 128, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]
    actual = (
        (p.doc_id, p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    )
    assert sort_rows(actual) == sort_rows(expected)

    sequence_bytes = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(
            sequence_bytes.setdefault(piece.sequence_id, b"")
        )
        sequence_bytes[piece.sequence_id] += bytes(piece.ids)
    assert max(map(len, sequence_bytes.values())) == 4 * 128
    assert len(sequence_bytes) <= sum(piece.length for piece in pieces) / 128 + 3
    sequences = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: bytes(row.ids) for row in sequences} == sequence_bytes


@pytest.mark.parametrize(
    "capacity, n_pieces", [(1, 5), (64, 30), (512, 10**6), (8192, 10**5)]
)
def test_plan_covers_histogram_exactly_and_is_near_optimal(capacity, n_pieces):
    lengths = np.random.default_rng(0).lognormal(np.log(capacity / 4), 0.8, n_pieces)
    histogram = np.bincount(
        np.clip(lengths.astype(int), 1, capacity), minlength=capacity + 1
    )
    plan = patterns.plan_layouts(histogram)
    planned_counts = Counter()
    for layout, count in plan:
        assert sum(length * n for length, n in layout) <= capacity
        for length, n in layout:
            planned_counts[length] += n * count
    assert [
        planned_counts[length] for length in range(capacity + 1)
    ] == histogram.tolist()
    lower_bound = histogram @ np.arange(capacity + 1) / capacity
    assert sum(count for _, count in plan) <= lower_bound * 1.002 + 2


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4, 3, 3], minlength=11) * 1000
    assert sum(count for _, count in patterns.plan_layouts(histogram)) == 1000
    assert sum(count for _, count in patterns.pack_residuals(histogram.tolist())) > 1100


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_documents(make_corpus(spark, []), 2048).collect() == []
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


@pytest.mark.parametrize("cached_words", [1, 40])
def test_cache_overflow_does_not_change_pieces(spark, cached_words):
    documents_df = make_corpus(
        spark, [(n, random_text(n, n * 7 % 90)) for n in range(60)] + edge_case_rows()
    )

    def collect_pieces(**options):
        rows = tokenize_pieces(documents_df.coalesce(1), 128, **options).collect()
        return sort_rows((row.doc_id, row.piece, bytes(row.ids)) for row in rows)

    assert collect_pieces(cached_words=cached_words) == collect_pieces()
