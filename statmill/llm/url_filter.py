"""Allow or block URLs by matching rules, falling back to boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.arrays import bind
from statmill.llm.boosting import (
    BoostedTrees,
    collect_sample,
    fit_boosted_trees,
    sigmoid_column,
)
from statmill.llm.corpus import ascii_lower, get_shuffle_partitions
from statmill.llm.sampling import sample_by_hash
from statmill.operators.joins import lookup_join
from statmill.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as gambling, adult, drug, advertising or spam content.
ABUSIVE_HOST_WORDS = tuple(
    "adult porn xxx casino poker bets betting pills viagra ads tracker spam warez".split()
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIXES = ("top_domain", "domain", "section", "extension")
_WORD = "word"
_AUGMENTATION_RATIO = 10
_WEAK_LABEL_WEIGHT = 0.5
_PRIOR_URLS = 10.0
_PRIOR_BENIGN_COUNT = 1.0


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus lookup tables of block counts for host words and each kind of suffix."""

    trees: BoostedTrees
    suffix_counts: dict[str, DataFrame]


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and the model's `block_score` for each input row.

    The host follows the first `://`, up to `/`, `?` or `#`, with A to Z lower-cased. The path then
    runs up to `?` or `#`. A null URL, or one without `://`, has both empty and is classified as
    usual. The longest matching rule applies, the earliest on ties; if none matches, the score is
    used. Duplicates are preserved, empty input returns no rows, and other columns are ignored.
    """
    urls = _with_matching_rule(_parse_urls(pages, F.col("page_id")), rules)
    featurised = _with_features(urls, model.suffix_counts, F.lit(None).cast("int"))
    score = sigmoid_column(bind(F.col("features"), model.trees.log_odds))
    scored = featurised.withColumn("block_score", score)
    predicted = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("verdict", predicted).alias("verdict")
    return scored.select("page_id", "host", "path", "rule", verdict, "block_score")


def label_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    abusive_words: Sequence[str] = ABUSIVE_HOST_WORDS,
) -> DataFrame:
    """Generate weak labels (url, blocked, weight and is_twin) for a crawl without manual labels.

    A matching rule's verdict is the label. Otherwise a host with an abusive word is blocked, and
    the rest are assumed benign at a lower weight, so that the trees do not block every URL that
    merely resembles a rule.

    A crawl's few abusive hosts share spurious lexical features, such as a hyphen. Each therefore
    gets a benign counterfactual (`is_twin`) that differs only in having the abusive words reversed.
    One benign URL in ten also generates such a pair, so that every listed word is learnt.
    """
    words = F.lit(list(abusive_words)).cast("array<string>")
    is_abusive = F.arrays_overlap(_extract_host_words(), words)
    is_known = F.col("verdict").isNotNull() | is_abusive

    def build_example(url: Column, blocked: Column, is_synthetic: bool) -> Column:
        weight = F.when(is_known | is_synthetic, 1.0).otherwise(_WEAK_LABEL_WEIGHT)
        fields = {
            "url": url,
            "blocked": blocked,
            "weight": weight,
            "is_twin": F.lit(is_synthetic),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def augment(host: Column, blocked: bool) -> Column:
        start = F.instr("url", "://") + len("://")
        return build_example(
            F.overlay("url", host, start, F.length("host")), F.lit(blocked), True
        )

    def reverse_abusive_words(host: Column) -> Column:
        tokens = F.regexp_extract_all(host, F.lit("[a-z]+|[^a-z]+"), 0)
        rewritten = F.transform(
            tokens,
            lambda x: F.when(F.array_contains(words, x), F.reverse(x)).otherwise(x),
        )
        return F.array_join(rewritten, "")

    bucket = F.pmod(
        F.xxhash64("url", F.lit("twin")),
        F.lit(_AUGMENTATION_RATIO * len(abusive_words) or 1),
    )
    abusive_host = F.concat(
        F.get(words, bucket.cast("int")), F.regexp_replace("host", "^[a-z]+", "")
    )
    synthetic = (
        F.when(F.col("verdict").isNotNull() | (F.col("host") == ""), F.array())
        .when(is_abusive, F.array(augment(reverse_abusive_words(F.col("host")), False)))
        .when(
            abusive_host.isNotNull(),
            F.array(
                augment(abusive_host, True),
                augment(reverse_abusive_words(abusive_host), False),
            ),
        )
        .otherwise(F.array())
    )
    original = build_example(
        F.col("url"), F.coalesce(F.col("verdict") == BLOCK, is_abusive), False
    )
    return _with_matching_rule(_parse_urls(pages), rules).select(
        F.inline(F.concat(F.array(original), synthetic))
    )


def train_url_model(labelled: DataFrame, max_examples: int = 50_000) -> UrlModel:
    """Train on rows with url, blocked and optionally weight. Null labels are ignored.

    Suffix and host word statistics cover all labelled URLs. The trees are fitted on at most
    `max_examples`, sampled by hash. The URLs are split into two folds, and each example uses only
    out-of-fold statistics to avoid target leakage.
    """
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    label_cols = [
        F.col("blocked").cast("int").alias("label"),
        weight.cast("double").alias("weight"),
    ]
    fold = F.pmod(F.xxhash64("url"), F.lit(2))
    urls = materialize(
        _parse_urls(labelled, *label_cols).dropna().withColumn("half", fold)
    )
    aggs = [
        _sum_by_fold(F.col("label")).alias("n_blocked"),
        _sum_by_fold(F.lit(1)).alias("n_urls"),
    ]
    parts = {kind: F.array(kind) for kind in _SUFFIXES} | {_WORD: _extract_host_words()}
    by_kind = F.create_map(
        *(expr for kind, part in parts.items() for expr in (F.lit(kind), part))
    )
    stacked = urls.select("half", "label", F.explode(by_kind).alias("kind", "suffixes"))
    stacked = stacked.withColumn("suffix", F.explode("suffixes"))
    counts = materialize(stacked.groupBy("kind", "suffix").agg(*aggs))
    suffix_counts = {
        kind: counts.filter(F.col("kind") == kind).select(
            F.col("suffix").alias(kind),
            F.struct("n_blocked", "n_urls").alias(f"{kind}_counts"),
        )
        for kind in parts
    }
    sample_key = F.xxhash64("url", F.lit("sample"))
    sampled_urls = sample_by_hash(urls, sample_key, max_examples).repartition(
        get_shuffle_partitions(urls), sample_key
    )
    sampled_urls = materialize(sampled_urls)
    examples = _with_features(sampled_urls, suffix_counts, F.col("half").cast("int"))
    sample = collect_sample(
        examples.select(sample_key.alias("draw"), "label", "weight", "features"),
        F.col("draw"),
        max_examples,
    )
    trees = fit_boosted_trees(
        sample["features"], sample["label"].astype(np.float64), sample["weight"]
    )
    return UrlModel(trees, suffix_counts)


def _sum_by_fold(value: Column) -> Column:
    return F.array(
        *(F.sum(F.when(F.col("half") == fold, value).otherwise(0)) for fold in (0, 1))
    )


def _parse_urls(df: DataFrame, *extra_cols: Column) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parts = df.select(
        url.alias("url"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
        *extra_cols,
    )
    return parts.withColumns(
        {
            "top_domain": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
            "section": F.regexp_extract("path", "^/([^/]*)/", 1),
            "extension": F.lower(
                F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})\z", 1)
            ),
        }
    )


def _extract_host_words() -> Column:
    return F.array_distinct(F.regexp_extract_all("host", F.lit("[a-z]+"), 0))


def _max_word_block_rates(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the highest block rate among each host's words, per fold and across both folds.

    The top-level domain is excluded because it has its own statistic. Unseen words count as 0.
    """
    n_blocked, n_urls = (
        F.col(f"{_WORD}_counts.{name}") for name in ("n_blocked", "n_urls")
    )
    counts = [(n_blocked[fold], n_urls[fold]) for fold in (0, 1)]
    counts.append((n_blocked[0] + n_blocked[1], n_urls[0] + n_urls[1]))
    rates = (
        F.max(blocked / (total + _PRIOR_BENIGN_COUNT)) for blocked, total in counts
    )
    non_tld_words = F.array_remove(
        _extract_host_words(), F.substring_index("host", ".", -1)
    )
    words = urls.select("host").distinct().withColumn(_WORD, F.explode(non_tld_words))
    matched = lookup_join(words, word_counts, [_WORD])
    return materialize(matched.groupBy("host").agg(F.array(*rates).alias("word_rates")))


def _with_matching_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), F.col("host")).endswith(
            f".{rule.host.lower()}"
        )
        rule_and_verdict = F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        return F.when(
            host_matches & F.col("path").startswith(rule.path), rule_and_verdict
        )

    by_length = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, by_length), F.lit(None).cast("array<string>")
    )
    return urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _with_features(
    urls: DataFrame, suffix_counts: dict[str, DataFrame], holdout_fold: Column
) -> DataFrame:
    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / (F.length(column) + 1)

    def block_rate(kind: str) -> Column:
        n_blocked, n_urls = (
            F.coalesce(
                F.get(by_fold, 1 - holdout_fold), by_fold[0] + by_fold[1], F.lit(0)
            )
            for by_fold in (
                F.col(f"{kind}_counts.n_blocked"),
                F.col(f"{kind}_counts.n_urls"),
            )
        )
        return (n_blocked + _PRIOR_URLS / 2) / (n_urls + _PRIOR_URLS)

    urls = lookup_join(
        urls, _max_word_block_rates(urls, suffix_counts[_WORD]), ["host"], "left"
    )
    for kind in _SUFFIXES:
        urls = lookup_join(urls, suffix_counts[kind], [kind], "left")
    features = [
        F.coalesce(
            F.get("word_rates", F.coalesce(1 - holdout_fold, F.lit(2))), F.lit(0.0)
        ),
        *(F.length(part) for part in ("url", "host", "path", "query")),
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches("path", "/[^/]"),
        count_matches("query", "[^&]+"),
        *(match_ratio(part, "[0-9]") for part in ("url", "host")),
        match_ratio("host", "[aeiou]"),
        *(_entropy(F.col(part)) for part in ("url", "host")),
        *map(block_rate, _SUFFIXES),
    ]
    return urls.withColumn(
        "features", F.array(*(feature.cast("double") for feature in features))
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.split(text, ""))
    return F.when(text == "", 0.0).otherwise(
        F.aggregate(characters, F.lit(0.0), add_entropy_term)
    )
