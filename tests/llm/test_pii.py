import random
import re

import pytest

from statmill.llm.pii import BASE_KINDS, find_personal_data, train_pii_model
from statmill.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# All addresses and numbers below are synthetic test data.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a@b.c",
    "_d@e.f",
    "@",
    ".",
    "-",
    " ",
    "\n",
    "+",
    "😀",
    "é",
    "1.2.3.4",
    "255",
    "256",
    "0000255",
    "4111111111111111",
    "4111 1111-1111 1112",
    "+1 (555) 555-0100",
    "7",
    "x",
    "(",
    "030 1234 5678",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        generate_synthetic_examples(
            make_corpus(
                spark, [(n, random_text(n, 20)) for n in range(300)] + edge_case_rows()
            )
        )
    )


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind in BASE_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference_and_model_spans_do_not_overlap(spark, model):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 25))) for n in range(600)
    ] + edge_case_rows()
    results = find_personal_data(
        with_clashing_columns(make_corpus(spark, rows)), model
    ).collect()
    base_spans = (
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.is_base])
        for row in results
    )
    assert sort_rows(base_spans) == sort_rows(
        (row[0], reference_spans(row[1] or "")) for row in rows
    )
    for row in results:
        for model_span in (span for span in row.spans if not span.is_base):
            assert (
                sum(
                    span.start < model_span.end and model_span.start < span.end
                    for span in row.spans
                )
                == 1
            )


def test_model_redacts_pii_and_ignores_hard_negatives(spark, model):
    redactions = {
        "Please call 5550100199 today": "Please call <phone> today",
        "😀 we are on (555) 010-0199, or jo@example.org.": "😀 we are on <phone>, or <email>.",
        "ask jane.doe [at] example [dot] com now": "ask <email> now",
        "seen from 2001:db8::8a2e:7334 and 192.0.2.7": "seen from <ip> and <ip>",
        "pay with 4111.1111.1111.1111 soon": "pay with <card> soon",
        "call 555-010-0199 555-010-0188 555-010-0177 now": "call <phone> <phone> <phone> now",
        "Amex 3782 822463 10005 1234": "Amex <card> 1234",
        "ssn 078-05-1120": "ssn <id>",
        f'token = "{"f0dd" * 10}"': 'token = "<secret>"',
    }
    hard_negatives = [
        "your order 5550100199 left",
        "on 2024-03-15 at 12:30:05",
        "ISBN 9780000000019",
        "sizes 100 200 3000 sold",
        f"commit {'f0dd' * 10}",
        "it is 3fa29551029384b7c1",
        "",
    ]
    cases = [*redactions.items(), *zip(hard_negatives, hard_negatives)]
    result_df = find_personal_data(
        make_corpus(spark, [(n, case[0]) for n, case in enumerate(cases)]), model
    )
    redacted = [row.redacted for row in result_df.orderBy("doc_id").collect()]
    assert redacted == [case[1] for case in cases]


def test_detects_unseen_formats_from_context(spark, model):
    redactions = {
        "Telefon 030/1234567 bitte": "Telefon <phone> bitte",
        "appelez le 01-23-45-67-89 ce soir": "appelez le <phone> ce soir",
        "client_secret: Zm9vYmFyMTIzNDU2Nzg5MGFiY2RlZg== here": "client_secret: <secret> here",
    }
    result_df = find_personal_data(
        make_corpus(spark, list(enumerate(redactions))), model
    )
    assert [row.redacted for row in result_df.orderBy("doc_id").collect()] == [
        *redactions.values()
    ]


def test_synthetic_examples_sample_full_text_and_use_its_numbers_as_negatives(spark):
    text = (
        "start " * 10
        + "later " * 900
        + "we sold 120 400 5500 units. Please call 555 0100 now"
    )
    examples = generate_synthetic_examples(
        make_corpus(spark, [(1, text)]), n_snippets=1
    ).collect()
    assert sum("later" in row.text for row in examples) >= 20
    (negative_example,) = (row for row in examples if "120 400 5500" in row.text)
    assert negative_example.spans == [] and not any(
        "555 0100" in row.text for row in examples
    )


def test_held_out_precision_and_recall(spark, model):
    held_out_df = make_corpus(
        spark, [(n, random_text(-n, 20)) for n in range(1000, 1060)]
    )
    examples = generate_synthetic_examples(held_out_df, 60, 12).collect()[:720]
    documents = make_corpus(spark, [(n, row.text) for n, row in enumerate(examples)])
    results = find_personal_data(documents, model).collect()
    true_spans = {
        (n, span.start, span.end)
        for n, row in enumerate(examples)
        for span in row.spans
    }
    predicted_spans = [
        (span.is_base, (row.doc_id, span.start, span.end))
        for row in results
        for span in row.spans
    ]
    model_spans = {span for is_base, span in predicted_spans if not is_base}
    assert len(model_spans & true_spans) >= 0.97 * len(model_spans)
    assert len({span for _, span in predicted_spans} & true_spans) >= 0.9 * len(
        true_spans
    )


def test_handles_long_runs_and_many_spans(spark, model):
    rows = [
        (1, "a" * 300_000 + " @"),
        (2, "1 " * 150_000),
        (3, "x@y" + ".z" * 100_000),
        (4, "a@b.c é " * 20_000),
    ]
    results = {
        row.doc_id: row
        for row in find_personal_data(make_corpus(spark, rows), model).collect()
    }
    assert [len(results[n].spans) for n in (1, 2, 3, 4)] == [0, 0, 1, 20_000]
    assert results[4].redacted == "<email> é " * 20_000


def test_empty_tables(spark, model):
    assert find_personal_data(make_corpus(spark, []), model).collect() == []
    untrained_model = train_pii_model(
        generate_synthetic_examples(make_corpus(spark, [])).limit(0)
    )
    result_df = find_personal_data(
        make_corpus(spark, [(1, "call 555-010-0199 or a@b.c")]), untrained_model
    )
    assert result_df.first().redacted == "call 555-010-0199 or <email>"
