import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from statmill.errors import LoadError, StatmillError
from statmill.llm import queries, rans
from statmill.llm.byte_tokens import ByteLevelEncoder
from statmill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def expected_documents(rows, eos_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    rows = [(doc_id, text or "") for doc_id, text, *_ in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0], zlib.crc32(row[1].encode())))
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    token_ids = [[*encoding.ids, eos_id] for encoding in encodings]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]


def read_token_documents(spark, token_dir, *token_range):
    rows = read_token_files(spark, str(token_dir), *token_range).collect()
    return [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def skewed_ids(n_ids):
    ids = np.random.default_rng(n_ids).zipf(1.3, n_ids) % 70_000
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids))


@pytest.mark.parametrize("n_ids", [1, 2, 512, 513, 2048, 2049, 30_001])
def test_block_round_trips_full_and_partial_ranges(n_ids):
    ids, table = skewed_ids(n_ids)
    block = rans.encode(ids, table, max_lanes=4)
    table = rans.FrequencyTable.from_bytes(table.to_bytes())
    for start, end in [(0, None), (n_ids // 3, n_ids // 2), (n_ids - 1, n_ids), (0, 0)]:
        assert rans.decode(block, table, start, end).tolist() == ids[start:end].tolist()


def test_block_size_is_close_to_entropy_bound():
    ids, table = skewed_ids(600_000)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = counts @ np.log2(len(ids) / counts) / 8
    assert len(rans.encode(ids, table)) < 1.03 * entropy_bytes


def test_encodes_rare_ids_and_rejects_unseen_ids():
    table = rans.FrequencyTable.from_counts(np.array([10**15, 0, 1]))
    ids = np.array([2] * 700 + [0] * 700)
    assert rans.decode(rans.encode(ids, table), table).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([1]), table)


def test_decode_isolates_corruption_and_detects_frequency_table_mismatch():
    ids, table = skewed_ids(10_000)
    block = bytearray(rans.encode(ids, table, max_lanes=4))
    block[-500] ^= 1
    assert rans.decode(block, table, 0, 8000).tolist() == ids[:8000].tolist()
    with pytest.raises(LoadError, match="checksum"):
        rans.decode(block, table)
    with pytest.raises(LoadError, match="frequency table"):
        rans.decode(block, skewed_ids(5)[1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cached_chunks", [2, 10_000])
def test_chunked_encoding_matches_reference_tokenizer(name, cached_chunks):
    rng = random.Random(cached_chunks)
    fragments = [" "] * 9 + [
        "the",
        "Word",
        "s",
        "ll",
        "'",
        "'t",
        "12",
        ".",
        ",",
        "...",
        "-",
        "\x00",
    ]
    fragments += [*"\n\n\t\r\x0b\x1c\x85\xa0 ᠎   　", *"éà日😀٣́—"]
    fragments += ["<|endoftext|>", "<|", "x" * 60]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoder = ByteLevelEncoder(
        tokenizer_file(name).read_text(), np.dtype("u2"), cached_chunks
    )
    for n_texts, max_fragments in [(1, 0), (1, 1), (800, 4), (800, 30), (800, 30)]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(n_texts)
        ]
        ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
        expected = [
            e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_token_files_round_trip_in_order_and_support_range_reads(spark, tmp_path):
    rows = [
        (n * 37 % 101 - 50, random_text(n, n * 7 % 90)) for n in range(120)
    ] + edge_case_rows()
    rows += [(2**63 - 1, "the <|endoftext|> end")]
    token_dir = tmp_path / "with space é"
    documents = with_clashing_columns(make_corpus(spark, rows))
    index = write_token_files(
        documents, str(token_dir), 70_000, block_tokens=900
    ).collect()
    expected = expected_documents(rows, 70_000)
    assert read_token_documents(spark, token_dir) == expected
    start, end = expected[40][1] + 1, expected[70][1]
    overlapping = [row for row in expected if row[1] < end and row[1] + row[2] > start]
    assert read_token_documents(spark, token_dir, start, end) == overlapping

    blocks_in_file_order = sorted(index, key=lambda block: (block.file, block.offset))
    assert len(index) > 10 and blocks_in_file_order == sorted(
        index, key=lambda block: block.start
    )
    n_bytes = sum(file.stat().st_size for file in token_dir.glob("*.rans"))
    assert n_bytes == sum(block.n_bytes for block in index)
    assert n_bytes < 1.5 * sum(block.n_tokens for block in index)


def test_rejects_corrupt_or_incomplete_files_and_prevents_overwrite(spark, tmp_path):
    documents = make_corpus(spark, [(1, random_text(1, 200))])
    with pytest.raises(LoadError, match="no complete set"):
        read_token_documents(spark, tmp_path)
    write_token_files(documents, str(tmp_path), 2)
    with pytest.raises(StatmillError, match="already has an index"):
        write_token_files(documents, str(tmp_path), 2)
    (file,) = tmp_path.glob("*.rans")
    original = file.read_bytes()
    # Simulate corruption: an altered document ID and a truncated file.
    for corrupted in (original[:4] + b"\x07" + original[5:], original[:-9]):
        file.write_bytes(corrupted)
        with pytest.raises(Exception, match="is damaged in the block at 0"):
            read_token_documents(spark, tmp_path)


def test_empty_table_round_trips(spark, tmp_path):
    assert write_token_files(make_corpus(spark, []), str(tmp_path), 2).count() == 0
    assert read_token_documents(spark, tmp_path) == []


def test_stored_token_ids_query_matches_reference_tokenizer(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    documents = expected_documents(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 2
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in documents]
    assert (
        list(map(tuple, queries.stored_token_ids(spark, sample_dir).collect()))
        == expected
    )
