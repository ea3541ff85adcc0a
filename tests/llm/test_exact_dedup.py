import hashlib
import re
from collections import defaultdict

import pytest

from statmill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

ROWS = [
    *((n, "the  common\ttext") for n in range(100, 160)),
    (99, "the common\r\ntext"),
    (99, "the common\r\ntext"),
    (None, "the common text"),
    *((n, random_text(n % 40, 5)) for n in range(50)),
    (70, " the common text"),
    (71, "The common text"),
    (72, "the\u00a0common text"),
    *edge_case_rows(),
]


def brute_force_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (n, ids[0], len(ids), rank == 0, digest) for rank, n in enumerate(ids)
        )


@pytest.mark.parametrize("support", [1e-4, 0.25, 1.0])
def test_marks_and_drops_same_duplicates_for_any_support_threshold(spark, support):
    documents_df = with_clashing_columns(make_corpus(spark, ROWS))
    expected = sort_rows(brute_force_dedup(ROWS))
    assert collect_sorted(mark_exact_duplicates(documents_df, support), "*") == expected
    deduplicated_df = drop_exact_duplicates(documents_df, support)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == sort_rows(
        (row[0],) for row in expected if row[3]
    )


def test_finds_frequent_digest_with_exact_count(spark):
    rows = [(n, "hot" if n % 3 == 2 else f"cold {n}") for n in range(300)]
    digests_df = spark.createDataFrame(rows, "doc_id long, text_sha256 string")
    assert collect_sorted(find_frequent_duplicates(digests_df, 0.1), "*") == [
        ("hot", 2, 100)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_corpus(spark, [])).collect() == []
    assert drop_exact_duplicates(make_corpus(spark, [])).collect() == []
