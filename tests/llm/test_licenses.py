import random

import pytest

from statmill.llm.license_texts import STANDARD_TEMPLATES, Template
from statmill.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def test_detects_every_standard_notice_at_any_offset_without_false_positives(spark):
    cases = [
        (template, offset)
        for template in STANDARD_TEMPLATES
        for offset in (0, 1, 2, 5, 31)
    ]
    rows = [
        (n, f"{random_text(n, offset)}\n{t.text.upper()}. {random_text(-n, offset)}")
        for n, (t, offset) in enumerate(cases)
    ]
    actual = scan_licenses(
        with_clashing_columns(make_corpus(spark, rows + edge_case_rows()))
    ).collect()
    expected = [(n, [(t.license, 1.0, offset)]) for n, (t, offset) in enumerate(cases)]
    expected += [(row[0], []) for row in edge_case_rows()]
    matches = (
        (row.doc_id, [tuple(match[:3]) for match in row.matches]) for row in actual
    )
    assert sort_rows(matches) == sort_rows(expected)


def test_distinguishes_licenses_in_the_same_family(spark):
    def make_gnu_header(variant, version):
        name = f"GNU {variant} General Public License"
        return (
            "This library is free software; you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation; either version "
            f"{version}, or (at your option) any later version. {random_text(1, 9)} See the {name}."
        )

    texts = {
        template.license: template.text for template in reversed(STANDARD_TEMPLATES)
    }
    numbered_bsd = (
        texts["BSD-3-Clause"]
        .replace(". ", ". 2. ")
        .replace("the copyright holder", "Jo")
    )
    cases = {
        make_gnu_header("Lesser", "3 of the License"): ["LGPL-3.0"],
        make_gnu_header("Lesser", "2.1 of the License"): ["LGPL-2.1"],
        make_gnu_header("Affero", "3 of the License"): ["AGPL-3.0"],
        make_gnu_header("Library", "2 of the License"): ["LGPL-2.0"],
        make_gnu_header("", "1"): ["GPL-1.0"],
        make_gnu_header("", "9 of the License"): ["GPL"],
        make_gnu_header("", "2")
        + make_gnu_header("Lesser", "3"): ["GPL-2.0", "LGPL-3.0"],
        "subject to the terms of the Mozilla Public License, v. 1.1. If a copy": [
            "MPL-1.1"
        ],
        "CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Photo: CC BY-NC-ND 4.0, text: CC BY-SA 3.0": [
            "CC-BY-NC-ND-4.0",
            "CC-BY-SA-3.0",
        ],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        numbered_bsd: ["BSD-3-Clause"],
        "Licensed under the Apache License, Version 3.0": [],
    }
    result_df = scan_licenses(make_corpus(spark, list(enumerate(cases))))
    assert collect_sorted(result_df, "doc_id", "licenses") == sort_rows(
        enumerate(cases.values())
    )


def test_retrieval_matches_exact_shingle_containment(spark):
    def shingles(text):
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(1)
    templates = [Template(f"L{n}", random_text(n, 10 + 13 * n)) for n in range(12)]
    notices = [
        replace_random_words(templates[n % 12].text, n, rng.randint(0, 1 + n % 12))
        for n in range(200)
    ]
    rows = [
        (n, f"{random_text(-n, n)} {notices[n]} {random_text(n + 99, 9)}")
        for n in range(1, 200)
    ]
    expected = [
        (
            n,
            [
                t.license
                for t in templates
                if len(shingles(t.text) & shingles(text)) / len(shingles(t.text)) >= 0.8
            ],
        )
        for n, text in rows
    ]
    assert 20 < sum(not licenses for _, licenses in expected) < 150
    result_df = scan_licenses(make_corpus(spark, rows), templates)
    assert collect_sorted(result_df, "doc_id", "licenses") == sort_rows(expected)


def test_detects_multiple_notices_at_end_of_long_text(spark):
    text = f"{random_text(1, 50_000)} Licensed under CC BY-NC 4.0. All rights reserved."
    assert scan_licenses(make_corpus(spark, [(1, text)])).first().licenses == [
        "CC-BY-NC-4.0",
        "proprietary",
    ]


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    assert (
        scan_licenses(make_corpus(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(make_corpus(spark, []), [Template("MIT", "MIT")])
