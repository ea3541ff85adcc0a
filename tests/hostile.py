"""Small adversarial input tables, covering the edge cases that their key constraints allow.

All rows are synthetic, including the corrupt files and malformed JSON. Each table is skewed so
that one key has about a third of the rows, and timestamps have low cardinality to force ties.
"""

import json
from random import Random

from statmill.models.weights import DEFAULT_MODEL
from statmill.operators.reports import REPORT_SERIES
from tests.support import add_rows, at_minute

HOST = "https://data.example.org"
API = "https://api.example.org/population?nation="

_SERIES_IDS = [
    f"{REPORT_SERIES}  ",
    "B",
    " B ",
    "b",
    "B ",
    "",
    "  ",
    None,
    "～",
    "\U0001f600",
]
_YEARS = [
    "2012",
    "2013",
    " 2013",
    "2014",
    "2015",
    "2018",
    "2019",
    "0001",
    "13",
    "2013.0",
    "",
    None,
]
_PERIODS = ["Q01", "Q01 ", "Q02", "Q03", "Q04", "Q05", "q01", "Q1", "", None]
_NUMERIC_VALUES = [
    "1",
    "+1",
    " 1.0",
    "2.0e0",
    "-2",
    "0",
    "-0.0",
    "0.1",
    "0.2",
    "0.3",
    "7.125",
    "-950.5",
]
_NON_NUMERIC_VALUES = ["-", "", "   ", "(NA)", "1,5", "2.0*", None]
_NON_FINITE_VALUES = ["NaN", "Infinity", "-Infinity"]
_STATUSES = [200, 200, 200, 200, 304, 399, 400, 404, 503, None]
_FILE_NAMES = [
    "a.data.0.Current",
    "A.data.0.current",
    "b.data.0.Current",
    "a.data.1.History",
    "_a.txt",
    ".a",
    "a.txt",
    "a.txt ",
    "r&d.txt",
    "é.data.2",
    "a%20b.txt#top",
]
_HEADERS = [
    "series_id   \tyear\tperiod\t   value\tfootnote_codes",
    "series_id\tyear\tperiod\tvalue",
    "value\tperiod\tyear\tseries_id\tunit",
    "series_id\tyear\tperiod\tvalue \tvalue",
    "SERIES_ID\tyear\tperiod\tVALUE",
    "series_id \tyear\tperiod\tvalue\t",
    "<html><body>Down for maintenance</body></html>",
]
_WORDS = [
    "great",
    "GREAT",
    "slow",
    "café",
    "café",
    "straße",
    "добро",
    "not",
    "zzz",
    "x1y",
]
_KNOWN_WORDS = ["great", "slow", "café", "cafe", "straße", "добро", "x"]
_VERSIONS = ["1", "2", "9", "10"]


def write_tables(data_dir, seed: int = 0) -> str:
    """Write each table as three files, so that streaming queries can read one per micro-batch."""
    rng = Random(seed)
    tables = {
        "series_rows": [
            (*_random_series_cells(rng), _skewed_choice(rng, ["f1", "f2", "f3"]))
            for _ in range(1500)
        ],
        "series_revisions": _with_duplicates(
            rng,
            [
                (n, *_random_series_cells(rng), at_minute(rng.randrange(6)))
                for n in range(600)
            ],
        ),
        "index_pages": [_random_index_page(rng, n) for n in range(60)],
        "file_responses": [_download(rng, n) for n in range(300)],
        "landed_files": [
            (url, name, at_minute(rng.randrange(3)), _random_series_file(rng))
            for url in _directory_urls(22)[3:]
            for name in rng.sample([*_FILE_NAMES, "README"], 5)
        ],
        "api_responses": [_random_api_response(rng, n) for n in range(150)],
        "population_file": [("population.json", at_minute(0), _home_snapshot())],
        "review_texts": [
            (
                n - 20,
                at_minute(rng.randrange(500_000)),
                _random_text(rng),
                _random_label(rng),
            )
            for n in range(200)
        ],
        "score_requests": _with_duplicates(rng, [_request(rng, n) for n in range(200)]),
        "model_versions": [
            (model, version, at_minute(rng.randrange(90_000)), None)
            for model, versions in [
                (DEFAULT_MODEL, [*_VERSIONS, "011", "v12", "-3"]),
                ("drafts", ["beta"]),
                ("huge", ["1", "9" * 25]),
            ]
            for version in versions
        ],
        "model_weights": [
            (model, version, word, rng.randint(-200, 200) / 64)
            for model, version in [
                *((DEFAULT_MODEL, v) for v in _VERSIONS),
                ("new", "1"),
            ]
            for word in rng.sample(_KNOWN_WORDS, 5)
        ],
        "serving_endpoints": [
            ("main", DEFAULT_MODEL, "1"),
            ("canary", DEFAULT_MODEL, "10"),
            ("weightless", DEFAULT_MODEL, "5"),
            ("unnumbered", DEFAULT_MODEL, "v12"),
            ("unregistered", "new", "1"),
            ("idle", "missing", "1"),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_rows(data_dir, **{name: rows[part::3]})
    return str(data_dir)


def _skewed_choice(rng, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)


def _random_series_cells(rng):
    value_pool = rng.choices(
        [_NUMERIC_VALUES, _NON_NUMERIC_VALUES, _NON_FINITE_VALUES], [80, 19, 1]
    )[0]
    key = _skewed_choice(rng, _SERIES_IDS), rng.choice(_YEARS), rng.choice(_PERIODS)
    return *key, rng.choice(value_pool), rng.choice([None, " R ", "\tP"])


def _directory_urls(count):
    return [f"{HOST}/pub/", *(f"{HOST}/pub/d{n}/" for n in range(1, count))]


def _random_index_page(rng, page_id):
    link_templates = [
        '<a href="{}">x</a>',
        "<A class=f\nHREF = '/pub/elsewhere/{}?v=2'>x</A>",
        '<a title="a > b" href="https://other.example.org/{}">',
        '<!-- <a href="{}"> -->',
        "<script>'<a href=\"{}\">'</script>",
        '<a data-href="{}"><link href="style.css">',
    ]
    file_names = rng.choices(_FILE_NAMES, k=rng.choice([0, 4, 9, 14]))
    links = [
        rng.choice(link_templates).format(name.replace("&", "&amp;"))
        for name in file_names
    ]
    non_file_links = [
        '<a href="../">',
        '<a href="?C=N;O=D">',
        '<a href="">',
        "<a href=d2/>",
        "<a name=x>",
    ]
    html = None if rng.random() < 0.05 else "\n".join(links + non_file_links)
    url = _skewed_choice(rng, _directory_urls(18))
    return page_id, url, at_minute(rng.randrange(4)), rng.choice(_STATUSES), html


def _random_series_file(rng):
    def random_line():
        cells = [cell or "" for cell in _random_series_cells(rng)[:4]] + ["R", "extra"]
        return "\t".join(cells[: rng.choice([4, 4, 5, 5, 5, 6, 2])])

    if rng.random() < 0.2:
        return rng.choice([b"", b"\r\n \t\n", _HEADERS[0].encode()])
    header = _skewed_choice(rng, _HEADERS)
    lines = [
        " ",
        header,
        *(random_line() for _ in range(rng.randrange(30))),
        "\t \t",
        header,
    ]
    return rng.choice(["\n", "\r\n", "\r"]).join(lines).encode()


def _download(rng, response_id):
    urls = [url + name for url in _directory_urls(20) for name in _FILE_NAMES]
    content = None if rng.random() < 0.1 else _random_series_file(rng)
    return (
        response_id,
        _skewed_choice(rng, urls),
        at_minute(rng.randrange(4)),
        rng.choice(_STATUSES),
        content,
    )


def _random_population_record(rng):
    fields = {
        "Nation ID": ["N1", "N1", 7, None],
        "Nation": ['Côte "d\'Or"', "", {"name": "x"}],
        "Year": [2013, 2014, "2015", 2016.9, 2018, 2019, None, "n/a", True],
        "Population": [
            100,
            110.0,
            110.7,
            "120",
            "1.5e2",
            -3.9,
            2**40,
            "n/a",
            None,
            [1],
        ],
        "Estimated": [True, False, None],
        "Area": [1, 2.0],
        "Rank": [3, -4],
        "Remark": [None],
    }
    if rng.random() < 0.1:
        return rng.choice([None, 5, "text", [2013], {}])
    return {
        name: rng.choice(values)
        for name, values in fields.items()
        if rng.random() < 0.9
    }


def _random_api_response(rng, response_id):
    envelope = {
        "meta": {"data": [1]},
        "data": [_random_population_record(rng) for _ in range(rng.randrange(9))],
    }
    body = json.dumps(
        envelope, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    invalid_bodies = [
        None,
        "",
        body[:-2],
        body + "}",
        body + body,
        "<html>",
        "null",
        "7",
        "{}",
    ]
    invalid_bodies += [
        '{"data": null}',
        '{"data": {"Year": 2013}}',
        '{"Data": [{}]}',
        f"[{body}]",
    ]
    url = _skewed_choice(rng, [f"{API}{n}" for n in range(25)])
    timestamp = at_minute(rng.randrange(5))
    if response_id == 0:
        return response_id, f"{API}0", at_minute(9), 200, _home_snapshot()
    body = rng.choice(invalid_bodies) if rng.random() < 0.3 else body
    return response_id, url, timestamp, rng.choice(_STATUSES), body


def _home_snapshot():
    populations = [
        (2012, 0),
        (2013, 100),
        ("2013", 130.9),
        (2014, "110"),
        (2015, None),
        (2018, 120),
    ]
    populations += [(2019, -5), (None, 7), (13, 8), (2030, 9)]
    return json.dumps(
        {"data": [None, *({"Year": y, "Population": p} for y, p in populations)]}
    )


def _random_text(rng):
    if rng.random() < 0.15:
        return rng.choice([None, "", "42 \U0001f600", "great " * 3000])
    words = rng.choices(_WORDS, k=rng.randrange(1, 9))
    return "".join(
        word + rng.choice([" ", "_", "'", "\n", "\t", "7"]) for word in words
    )


def _random_label(rng):
    return rng.choice(
        ["POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE", "positive", None]
    )


def _request(rng, request_id):
    endpoints = [
        "main",
        "Main",
        "canary",
        "weightless",
        "unnumbered",
        "unregistered",
        "nobody",
    ]
    inputs = (
        None
        if rng.random() < 0.1
        else [_random_text(rng) for _ in range(rng.randrange(4))]
    )
    half_hour_boundary = rng.choice([0, 45_000, 90_000]) + 30 * rng.randrange(40)
    minutes = half_hour_boundary + rng.choice([0, 0, 0.001])
    return request_id, _skewed_choice(rng, endpoints), at_minute(minutes), inputs
