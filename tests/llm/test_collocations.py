import logging
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statmill.llm import queries
from statmill.llm.collocations import PhraseRules, split_score, mine_collocations
from tests.llm.corpora import sort_rows, edge_case_rows, with_clashing_columns

SCHEMA = "text string, lang string"


def brute_force_collocations(rows, rules):
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        lowercased = (text or "").encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for ngram_size in range(1, rules.max_words + 1):
                ngrams = zip(*(words[start:] for start in range(ngram_size)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    return sort_rows(
        (lang, rank, *row)
        for lang, counts in counts_by_lang.items()
        for rank, row in enumerate(top_phrases(counts, rules), 1)
    )


def top_phrases(counts, rules):
    n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    candidates = [
        phrase
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= rules.min_count
    ]
    subsumed = {
        longer[i:j]
        for longer in candidates
        for j in range(len(longer) + 1)
        for i in range(j)
        if j - i < len(longer)
        and 100 * counts[longer] >= rules.absorb_percent * counts[longer[i:j]]
    }
    rows = []
    for phrase in set(candidates) - subsumed:
        splits = [
            (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
        ]
        score, _, split_counts = min(
            (2_000_000 * counts[phrase] // sum(c), k, c) for k, c in enumerate(splits)
        )
        rows.append((" ".join(phrase), counts[phrase], *split_counts, n_words, score))
    return sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
        : rules.top_k
    ]


def make_phrase_rows(seed, n_rows=150):
    """Generate (text, lang) rows with a few frequent words, rarer ones and overlapping phrases."""
    rng = random.Random(seed)
    words = ["the", "Of", "É", "é", "😀", "ｚ", "a b", *(f"w{n}" for n in range(60))]
    phrases = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(40)]
    terms = words + phrases
    weights = [1 / (1 + n % len(words)) for n in range(len(terms))]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    return [
        (
            "".join(
                term + rng.choice(separators)
                for term in rng.choices(terms, weights, k=60)
            ),
            rng.choice(["en", "en", "de", None, "und", ""]),
        )
        for _ in range(n_rows)
    ]


def collect_collocations(spark, rows, rules, **options):
    documents_df = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    input_df = with_clashing_columns(documents_df).withColumns(
        {"phrase": F.lit(1), "a": F.lit(2)}
    )
    return sort_rows(mine_collocations(input_df, rules, **options).collect())


def logged_extension_steps(caplog):
    return [
        record.args[0]
        for record in caplog.records
        if record.msg.startswith("Extending")
    ]


@pytest.mark.parametrize(
    "rules",
    [PhraseRules(10_000, 3), PhraseRules(7, 4, max_words=5, absorb_percent=60)],
    ids=["everything", "few long ones"],
)
def test_collocations_match_brute_force(spark, rules):
    rows = make_phrase_rows(rules.top_k) + [row[1:] for row in edge_case_rows()] * 4
    assert (
        collect_collocations(spark, rows, rules)
        == brute_force_collocations(rows, rules)
        != []
    )


def test_low_scoring_branches_are_pruned(spark, caplog):
    rng = random.Random(0)
    rules = PhraseRules(top_k=2, min_count=3)
    noise = [
        (" ".join(f"w{rng.randrange(30)}" for _ in range(200)), "en") for _ in range(50)
    ]
    rows = noise + [("new york. los angeles", "en")] * 5
    with caplog.at_level(logging.INFO, "statmill"):
        assert collect_collocations(spark, rows, rules) == brute_force_collocations(
            rows, rules
        )
    assert 4 <= sum(logged_extension_steps(caplog)) < 30 * 30 // 4


def test_breaks_ties_at_top_k_cutoff_with_small_max_steps(spark, caplog):
    rows = [(f"p{n} q{n} r{n}" if n % 2 else f"p{n} q{n}", "en") for n in range(8)] * 3
    rules = PhraseRules(top_k=3, min_count=3, max_words=3)
    with caplog.at_level(logging.INFO, "statmill"):
        actual = collect_collocations(
            spark, rows + [("p7 q7 r7", "en")], rules, max_steps=10
        )
    assert [row[2] for row in actual] == ["p7 q7 r7", "p0 q0", "p1 q1 r1"]
    assert max(logged_extension_steps(caplog)) == 10


def test_longer_phrase_subsumes_subphrases_even_if_its_branch_is_pruned(spark):
    rows = (
        [("the hong kong", "en")] * 8
        + [("hong kong", "en")] * 2
        + [("the", "en")] * 500
    )
    rows += [("san jose", "en")] * 4 + [("san", "en")] + [("la la la", "fr")] * 2
    assert collect_collocations(spark, rows, PhraseRules(top_k=1, min_count=4)) == [
        ("en", 1, "san jose", 4, 5, 4, 537, 888_888),
        ("fr", 1, "la la", 4, 6, 6, 6, 666_666),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", "en"), (" .\n", "en"), ("one", "en")]]
)
def test_corpus_without_bigrams_returns_no_rows(spark, rows):
    assert collect_collocations(spark, rows, PhraseRules(min_count=1)) == []


def test_scores_are_exact_beyond_64_bits(spark):
    count = 2**62 - 1
    left = 2**63 - 1
    right = 2**63 - 1
    score = split_score(F.lit(count), F.lit(left), F.lit(right))
    assert (
        spark.range(1).select(score).first()[0]
        == 2_000_000 * count // (left + right)
        == 499_999
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = zip(table["text"].to_pylist(), table["lang"].to_pylist())
    result_df = queries.collocations(spark, sample_dir)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert (
        sort_rows(result_df.collect())
        == brute_force_collocations(rows, PhraseRules())
        != []
    )
