import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from statmill.llm.fingerprints import compare_texts, fingerprint_documents
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

PARAGRAPHS = [random_text(n, 12) for n in range(40)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_sentence(sentence):
    if len(sentence.encode()) <= 512:
        return [sentence]
    offsets = range(3, len(sentence) + 1)
    boundaries = [
        end for end in offsets if zlib.crc32(sentence[end - 3 : end].encode()) % 64 == 0
    ]
    return [
        sentence[start:end] for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


def compute_merkle_root(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        chunks = [
            chunk
            for sentence in re.split("(?<=[.!?] )", paragraph)
            for chunk in split_sentence(sentence)
        ]
        leaves = (
            f"{sha256(f'sentence:{chunk}')[:32]}:{len(chunk)}" for chunk in chunks
        )
        paragraph_hash = sha256("paragraph:" + ",".join(leaves))
        sections[-1] += paragraph_hash
        if not paragraph or paragraph_hash[0] in "0123":
            sections.append("")
    return sha256(
        "document:"
        + "".join(sha256(f"section:{section}") for section in sections if section)
    )


def compare_pairs(spark, pairs):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    return [
        row[0]
        for row in df.orderBy("n")
        .select(compare_texts(F.col("a"), F.col("b")))
        .collect()
    ]


def test_fingerprints_match_reference_merkle_roots_and_are_unique_per_text(spark):
    texts = [
        "a\nb",
        "a\nb\n",
        "b\na",
        "a\n\nb",
        "ab",
        "a\r\nb",
        "\n",
        "\n".join(PARAGRAPHS),
        "x\n" * 30_000,
    ]
    texts += ["One. Two! ", "One. Two!", "One.\nTwo!", "So. " * 30_000]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = collect_sorted(
        fingerprint_documents(with_clashing_columns(make_corpus(spark, rows))),
        "doc_id",
        "fingerprint",
    )
    assert actual == sort_rows((row[0], compute_merkle_root(row[1])) for row in rows)
    assert len({root for _, root in actual}) == len({row[1] or "" for row in rows})


def test_locates_changed_paragraphs(spark):
    text = "\n".join(PARAGRAPHS)
    edited_text = "\n".join(["new", *PARAGRAPHS[:20], "edited", *PARAGRAPHS[21:]])
    long_text = "\n".join(map(str, range(20_000)))
    pairs = [
        (text, text),
        (text, edited_text),
        (text, "\n".join(PARAGRAPHS[1:])),
        (None, "x"),
        (long_text, long_text + "!"),
    ]
    assert [row.changed for row in compare_pairs(spark, pairs)] == [
        [],
        [0, 21],
        [],
        [0],
        [19_999],
    ]


def test_locates_removed_and_moved_paragraphs(spark):
    revisions = [
        PARAGRAPHS[:7] + PARAGRAPHS[8:],
        PARAGRAPHS[::-1],
        ["new", *PARAGRAPHS],
    ]
    revisions.append(PARAGRAPHS[:10] + PARAGRAPHS[11:] + PARAGRAPHS[10:11])
    diffs = compare_pairs(
        spark, [("\n".join(PARAGRAPHS), "\n".join(revision)) for revision in revisions]
    )
    assert [(row.changed, row.removed, row.moved) for row in diffs] == [
        ([], [7], []),
        ([], [], list(range(40))),
        ([0], [], []),
        ([], [], [10, 39]),
    ]


@pytest.mark.parametrize("stop", ["。", ""])
def test_similarity_stays_high_after_inserting_one_character_in_long_unspaced_text(
    spark, stop
):
    rng = random.Random(1)
    characters = [chr(0x4E00 + n) for n in range(900)]
    text = stop.join("".join(rng.choices(characters, k=20)) for _ in range(100))
    assert (
        0.8
        < compare_pairs(spark, [(text, f"{text[:700]}新{text[700:]}")])[0].likeness
        < 1
    )


def test_similarity_weights_shared_sentences_by_length(spark):
    pairs = [
        (None, ""),
        ("aaa\nb", "aaa\nc"),
        ("a", "b"),
        ("a\nb", "b\na"),
        ("Aa. B", "Aa. C"),
    ]
    similarities = [row.likeness for row in compare_pairs(spark, pairs)]
    assert similarities == pytest.approx([1, 6 / 10, 0, 4 / 6, 8 / 12])


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
