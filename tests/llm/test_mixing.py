import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statmill.llm.mixing import Mixture, mix_documents, mix_report
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
    split_words,
)

CYCLIC_MIXTURE = Mixture(weights=(3, 1, 2), total_share=1.5, max_epochs=2)


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(
    spark, either_route
):
    sizes = {"B": 10, "a": 100, "é": 60, None: 30}
    rows = [
        (1000 * n + k, random_text(k, 10), source)
        for n, source in enumerate(sizes)
        for k in range(sizes[source])
    ]
    report_df = mix_report(make_corpus(spark, rows), CYCLIC_MIXTURE)
    totals = (
        report_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    # The budget is 3000 words. "B", null and then "é" hit the two-epoch cap; "a" gets the rest.
    assert {row.source: row.target for row in totals} == pytest.approx(
        {"B": 200, "a": 1000, "é": 1200, None: 600}
    )
    assert all(row.taken == round(row.target) for row in totals)


def test_mix_with_edge_cases_approximates_targets_and_matches_report(spark):
    rows = [
        (n, random_text(n, 1 + n * 37 % 200), ("web", "books", None)[n % 3])
        for n in range(300)
    ]
    rows += edge_case_rows()
    documents_df = with_clashing_columns(make_corpus(spark, rows))
    report = mix_report(documents_df, CYCLIC_MIXTURE).collect()
    assert Counter((r.doc_id, r.size) for r in report) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for source in ("web", "books", None):
        source_rows = [row for row in report if row.source == source]
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2
        epochs = source_rows[0].target // source_rows[0].source_size
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 2),
        }

    mixed_df = mix_documents(documents_df.repartition(5), CYCLIC_MIXTURE)
    assert mixed_df.columns == documents_df.columns
    expected_copies = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == expected_copies
    )


def test_split_last_matches_sequential_selection_in_sampling_key_order(spark):
    rows = [
        (n, random_text(n, 1 + n * 37 % 200), ("web", "books", None)[n % 3])
        for n in range(30)
    ]
    rows += edge_case_rows() + [(77, " five\twords are\nright here ", "zoo")] * 2
    documents_df = with_clashing_columns(make_corpus(spark, rows))
    mixture = Mixture(
        {"web": 90, "books": 700, None: 5, "zoo": 0.5}, 0.65, split_last=True
    )
    quality = F.pmod("doc_id", F.lit(3)) + 1
    report = mix_report(documents_df, mixture, quality).collect()
    hashed_df = documents_df.select(
        "doc_id", "text", "source", F.xxhash64("doc_id", "text", F.lit(0))
    )

    def sampling_key(row):
        weight = 0.01 if row.doc_id is None else row.doc_id % 3 + 1
        return -math.log(((row[3] % 2**64 >> 12) + 0.5) / 2**52) / weight

    expected = Counter()
    budgets = {r.source: divmod(r.target, r.source_size) for r in report}
    for row, n_rows in sorted(
        Counter(hashed_df.collect()).items(), key=lambda item: sampling_key(item[0])
    ):
        (epochs, remaining), size = budgets[row.source], len(split_words(row.text))
        expected[row.doc_id] += n_rows * (
            epochs * size + min(size, round(remaining / n_rows))
        )
        budgets[row.source] = epochs, max(remaining - n_rows * size, 0)
    assert (
        sum((Counter({row.doc_id: row.taken}) for row in report), Counter())
        == +expected
    )
    mixed_rows = (
        mix_documents(documents_df, mixture, quality).select("doc_id", "text").collect()
    )
    assert (
        Counter(row.doc_id for row in mixed_rows for _ in split_words(row.text))
        == +expected
    )


def test_higher_quality_documents_are_sampled_more_often(spark):
    rows = [(n, random_text(n, 5), "web") for n in range(600)] + [
        (600, "unwanted", "spam")
    ]
    quality = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    report_df = mix_report(
        make_corpus(spark, rows), Mixture({"web": 1}, total_share=0.2), quality
    )
    sampled_ids = [
        doc_id for (doc_id,) in collect_sorted(report_df.filter("copies > 0"), "doc_id")
    ]
    assert len(sampled_ids) == 120 and 600 not in sampled_ids
    assert (
        0.8 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) / len(sampled_ids) < 0.97
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    report_df = mix_report(make_corpus(spark, rows), CYCLIC_MIXTURE)
    assert collect_sorted(report_df, "target", "taken") == [(0.0, 0)] * len(rows)
