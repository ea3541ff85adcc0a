import random
import re

from statmill.llm.queries import URL_RULES, url_verdicts
from statmill.llm.url_filter import classify_urls, label_urls, train_url_model
from tests.llm.corpora import sort_rows, collect_sorted, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"

# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/de/#f",
        "www.example.net",
        "/en/a",
        "example.net/en/",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("http://net/", "net", "/", "net/"),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?next=/en/", "example.net", "", None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("http://internet/", "internet", "/", None),
    ("x://a.example.com/de/\n://b", "a.example.com", "/de/\n://b", "example.com/de/"),
    ("http://É.org/fr/" + "é" * 100_000, "É.org", "/fr/" + "é" * 100_000, "org/fr/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages = with_clashing_columns(
        spark.createDataFrame([(n, case[0]) for n, case in cases], PAGES_SCHEMA)
    )
    results = classify_urls(
        pages, URL_RULES, train_url_model(label_urls(pages, URL_RULES))
    ).collect()
    assert sort_rows(row[:4] for row in results) == sort_rows(
        (n, *case[1:]) for n, case in cases
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in results:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_score >= 0.5 else "allow"
        )


def test_held_out_accuracy_on_new_hosts(spark, either_route):
    rng = random.Random(1)

    def make_url(n):
        name = "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 9)))
        if n % 4 == 0:
            return f"http://{name}{rng.getrandbits(30)}.example/go?a={n}&b=1&c=2"
        suffix = "invalid" if n % 4 == 1 else rng.choice(["example", "test"])
        return f"http://{name}.{suffix}/news/{n}.html"

    training_rows = [(make_url(n), n % 4 < 2) for n in range(1200)] + [
        (None, True),
        (make_url(2), None),
    ]
    model = train_url_model(
        spark.createDataFrame(training_rows, "url string, blocked boolean"),
        max_examples=1000,
    )
    result_df = classify_urls(
        spark.createDataFrame([(n, make_url(n)) for n in range(400)], PAGES_SCHEMA),
        [],
        model,
    )
    verdicts = collect_sorted(result_df, "page_id", "verdict")
    assert sum((verdict == "block") == (n % 4 < 2) for n, verdict in verdicts) >= 392


def test_empty_table_produces_no_verdicts(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    model = train_url_model(label_urls(pages, URL_RULES))
    assert classify_urls(pages, URL_RULES, model).collect() == []


def test_model_trained_on_crawl_generalizes_to_held_out_hosts_by_keyword(
    spark, sample_dir
):
    pages = spark.read.parquet(f"{sample_dir}/../sf0.1/pages.parquet")
    is_held_out = "pmod(xxhash64(split_part(url, '/', 3)), 4) = 0"
    model = train_url_model(label_urls(pages.filter(f"NOT {is_held_out}"), URL_RULES))
    held_out_df = label_urls(pages.filter(is_held_out), URL_RULES).filter("NOT is_twin")
    result_df = classify_urls(
        held_out_df.withColumnRenamed("blocked", "page_id"), [], model
    )
    outcomes = collect_sorted(result_df, "page_id", "verdict")
    true_positives = outcomes.count((True, "block"))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, "block")))
    assert (
        true_positives >= 0.95 * (true_positives + outcomes.count((True, "allow"))) > 0
    )

    verdict_by_host = {
        "kids-books.example.com": "allow",
        "city-news.example.com": "allow",
    }
    verdict_by_host |= {
        "porn.example.org": "block",
        "www.my-poker7.example.com": "block",
    }
    test_df = spark.createDataFrame(
        [(0, f"http://{host}/en/1") for host in verdict_by_host], PAGES_SCHEMA
    )
    assert (
        dict(
            collect_sorted(classify_urls(test_df, URL_RULES, model), "host", "verdict")
        )
        == verdict_by_host
    )


def test_url_verdicts_query_matches_reference_rule_lookup(spark, sample_dir):
    expected = []
    for page in (
        spark.read.parquet(f"{sample_dir}/pages.parquet").drop("html").collect()
    ):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", f"{page.url}#://").groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, None)
        )
        expected.append((page.page_id, host.lower(), path, *longest_match))
    results = url_verdicts(spark, sample_dir).collect()
    assert sort_rows(
        (*row[:4], row.rule and row.verdict) for row in results
    ) == sort_rows(expected)
