"""Synthetic labelled examples for training the PII model without annotated text.

Synthetic PII and non-PII look-alikes are injected into corpus snippets at known offsets, with or
without a preceding cue word. Numbers already in the corpus serve as negative examples when no cue
word is nearby. In a format template, `#` stands for a digit, `%` for a hex digit, `~` for a
lowercase letter, `^` for an uppercase letter or digit, and `!` for the Luhn check digit.
"""

import json
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.arrays import bind
from statmill.llm.corpus import document_id, document_text
from statmill.llm.pii import has_cue
from statmill.llm.sampling import sample_by_hash
from statmill.storage.scratch import materialize


class ValueFamily(NamedTuple):
    """Value formats for one PII kind (None for non-PII) and the cue words that may precede them.

    If `neighbours` is set, three values may appear consecutively, and a value in one of the
    `neighbours` formats may follow.
    """

    kind: str | None
    cues: tuple[str, ...]
    formats: tuple[str, ...]
    neighbours: tuple[str, ...] = ()


_PHONE_PREFIXES = ("call ", "phone: ", "Tel. ", "fax ", "mobile ", "teléfono ")
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial ",
    "ref ",
    "tracking id ",
    "total ",
)
_BARE_PHONE_FORMATS = (
    "##########",
    "0#########",
    "### ####",
    "###-####",
    "#### ######",
    "### ### ####",
)
_BARE_CARD_FORMATS = ("4###############", "5###############", "#### #### #### ####")
_UUID_FORMAT = "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%"
_SECRET_FORMATS = ("%" * 31 + "#", "#" + "%" * 39, "%" * 64, "~^#^" * 7, _UUID_FORMAT)
_ADJACENT_NUMBER_FORMATS = (" ###", " ####", " ##/##")
_VALUE_FAMILIES = (
    ValueFamily(
        "email",
        ("", "contact ", "mail: "),
        (
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~(dot)org",
            "~~~~~@~~~~ dot net",
            "~~~~## at ~~~~~~ dot com",
            "~~~ {at} ~~~ {dot} ~~~~ {dot} edu",
            "~~~~ AT ~~~~ DOT de",
        ),
    ),
    ValueFamily(
        "ip",
        ("", "host ", "IP "),
        (
            "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
        ),
    ),
    ValueFamily(
        "card",
        ("", "card ", "Visa ", "Amex "),
        (
            "4###.####.####.###!",
            "5###/####/####/###!",
            "4###########!",
        ),
    ),
    ValueFamily(
        "card",
        ("card ", "Visa ", "Amex "),
        (
            "4### #### #### ###!",
            "5###-####-####-###!",
            "37## ###### ####!",
            "4##############!",
        ),
        _ADJACENT_NUMBER_FORMATS,
    ),
    ValueFamily("card", ("card number ", "credit card: ", "Visa "), _BARE_CARD_FORMATS),
    ValueFamily(
        "phone",
        ("", "", *_PHONE_PREFIXES),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "(0##) #######",
        ),
        _ADJACENT_NUMBER_FORMATS,
    ),
    ValueFamily(
        "phone", ("", "", *_PHONE_PREFIXES), ("0## #### ####", "0# ## ## ## ##")
    ),
    ValueFamily("phone", _PHONE_PREFIXES, _BARE_PHONE_FORMATS),
    ValueFamily(
        "id", ("", "ssn ", "SSN: "), ("###-##-####",), _ADJACENT_NUMBER_FORMATS
    ),
    ValueFamily(
        "id",
        ("ssn ", "social security no. ", "passport "),
        ("#########", "### ## ####"),
    ),
    ValueFamily(
        "secret",
        ('token = "', "api_key=", "Bearer ", "secret: ", "ACCESS_KEY = '"),
        _SECRET_FORMATS,
    ),
    ValueFamily(
        "secret", ('password = "', "passwd: '", 'token="'), ("~~~~~~##", "^~#~^~~#~^~~")
    ),
    ValueFamily(
        "secret",
        ("", "use "),
        ("AKIA#" + "^" * 15, "ghp_#" + "^~" * 18, "sk-#" + "~^" * 16),
    ),
    ValueFamily(
        None,
        ("", "commit ", "sha256: ", 'checksum = "', 'id: "', "uuid="),
        _SECRET_FORMATS,
    ),
    ValueFamily(
        None,
        ('name = "', "file: '", 'class="'),
        ("~~~~~~##", "~~~~~~~~~.~~~", "~~~~-~~~~~"),
    ),
    ValueFamily(
        None,
        ("", "sizes ", "of "),
        ("##", "###", "####", "### ###", "#.##"),
        _ADJACENT_NUMBER_FORMATS,
    ),
    ValueFamily(
        None,
        ("", "", *_NON_PII_PREFIXES),
        (*_BARE_PHONE_FORMATS, "########", "978##########", "1############"),
    ),
    ValueFamily(
        None,
        ("", *_NON_PII_PREFIXES),
        ("9#################", "1###############", "##-######-##", "## ### ###"),
    ),
    ValueFamily(None, _NON_PII_PREFIXES, (*_BARE_CARD_FORMATS, "###-###-####")),
    ValueFamily(
        None,
        ("", "on ", "at "),
        (
            "20##-0#-1#",
            "1#.0#.20##",
            "0#/2#/19##",
            "19##-20##",
            "19## 19## 20## 20##",
            "1#:3#:0#",
            "##.######",
        ),
    ),
    ValueFamily(
        None,
        ("", "", "key "),
        (
            "%%%a########b%%%%",
            "f%%e##########c%",
            "a%#############d",
            "%%:%%:%%:%%:%%:%%",
            "~~~~ at ~~~ dot ~~~~~",
        ),
    ),
)

_SNIPPET_CHARS = 24
# Up to six words containing digits, with up to three words of context before and one after.
_EXISTING_NUMBER_PATTERN = (
    r"(?<!\S)(?:\S{1,64}+ ){0,3}(?:(?=\S{0,63}[0-9])\S{1,64}+ ?){1,6}\S{0,64}"
)


def generate_synthetic_examples(
    documents: DataFrame, n_snippets: int = 300, examples_per_document: int = 24
) -> DataFrame:
    """Generate `text` and ground-truth `spans` from up to `n_snippets` hash-sampled documents.

    Each document yields `examples_per_document` synthetic examples, injected into digit-stripped
    snippets from across its text, and up to as many negative examples from its existing numbers.
    Some filler snippets are always added so that a tiny or empty corpus can still train a model.
    """
    spark = documents.sparkSession
    text = document_text()
    seed = F.xxhash64(document_id(), text)
    seeds = F.transform(
        F.sequence(F.lit(1), F.lit(examples_per_document)),
        lambda n: F.xxhash64("seed", n),
    )

    def extract_snippet(snippet_seed: Column) -> Column:
        start = (
            F.pmod(
                snippet_seed, F.greatest(F.length("text") - _SNIPPET_CHARS, F.lit(1))
            )
            + 1
        )
        words = F.substring("text", start.cast("int"), 2 * _SNIPPET_CHARS)
        sanitized = F.translate(words, "0123456789@:", "")
        return F.struct(snippet_seed.alias("seed"), sanitized.alias("words"))

    numbers = F.filter(
        F.regexp_extract_all("text", F.lit(_EXISTING_NUMBER_PATTERN), 0),
        lambda x: ~has_cue(x),
    )
    numbers_by_hash = F.sort_array(
        F.transform(numbers, lambda x: F.struct(F.xxhash64(x), x.alias("text")))
    )
    columns = [
        F.transform(seeds, extract_snippet).alias("snippets"),
        F.slice(numbers_by_hash["text"], 1, examples_per_document).alias("numbers"),
    ]
    corpus_df = documents.select(seed.alias("seed"), text.alias("text")).select(
        "seed", *columns
    )
    filler_df = spark.range(n_snippets // 3 + 1, numPartitions=1).toDF("seed")
    filler_df = filler_df.withColumn("text", F.lit("so it goes on")).select(
        "seed", *columns
    )
    sample_df = materialize(
        sample_by_hash(corpus_df, F.col("seed"), n_snippets).union(filler_df)
    )
    synthetic_df = _inject_synthetic_values(sample_df.select(F.inline("snippets")))
    return synthetic_df.union(sample_df.select(F.explode("numbers"), F.array()))


def _inject_synthetic_values(snippets: DataFrame) -> DataFrame:
    families_json = json.dumps([family._asdict() for family in _VALUE_FAMILIES])
    array_fields = ", ".join(
        f"{name}: array<string>" for name in ValueFamily._fields[1:]
    )
    families = F.from_json(
        F.lit(families_json), f"array<struct<kind: string, {array_fields}>>"
    )
    with_family_df = snippets.select(
        "*", F.inline(F.array(_choose_by_hash(families, "family")))
    )

    def should_augment(salt: str) -> Column:
        return (F.size("neighbours") > 0) & _choose_by_hash(
            F.lit([True, False, False]), salt
        )

    cue = _choose_by_hash(F.col("cues"), "cue")
    template = _choose_by_hash(F.col("formats"), "format")
    n_values = F.when(
        should_augment("row") & ~template.rlike("^[3-5].* "), 3
    ).otherwise(1)
    neighbour = _fill_template(
        _choose_by_hash(F.col("neighbours"), "neighbour"), F.lit(0)
    )
    parts_df = with_family_df.select(
        "kind",
        F.concat(F.left("words", F.lit(_SNIPPET_CHARS)), F.lit(" "), cue).alias("lead"),
        F.transform(
            F.sequence(F.lit(1), n_values), lambda n: _fill_template(template, n)
        ).alias("values"),
        F.concat_ws(
            "",
            F.regexp_extract(cue, "[\"']$", 0),
            F.when(should_augment("followed"), neighbour),
            _choose_by_hash(F.lit([" ", ", ", ". ", "\n"]), "tail"),
            F.right("words", F.lit(_SNIPPET_CHARS)),
        ).alias("tail"),
    )

    def to_span(value: Column, index: Column) -> Column:
        start = F.length("lead") + index * (F.length(value) + 1)
        return F.struct(
            "kind", start.alias("start"), (start + F.length(value)).alias("end")
        )

    return parts_df.select(
        F.concat("lead", F.array_join("values", " "), "tail").alias("text"),
        F.filter(
            F.transform("values", to_span), lambda span: span["kind"].isNotNull()
        ).alias("spans"),
    )


def _choose_by_hash(options: Column, salt: str | Column) -> Column:
    return options[F.pmod(F.xxhash64("seed", F.lit(salt)), F.size(options)).cast("int")]


def _fill_template(template: Column, salt: Column) -> Column:
    alphabets = {
        "#": string.digits,
        "%": string.digits + "abcdef",
        "~": string.ascii_lowercase,
        "^": string.ascii_uppercase + string.digits,
    }

    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = (
            F.when(
                char == placeholder,
                _choose_by_hash(F.split(F.lit(alphabet), ""), F.array(salt, index)),
            )
            for placeholder, alphabet in alphabets.items()
        )
        return F.coalesce(*replacements, char)

    def with_check_digit(value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        valid_check_digits = F.filter(
            F.lit(list("0123456789")),
            lambda check_digit: F.call_function(
                "luhn_check", F.concat(digits, check_digit)
            ),
        )
        return F.replace(value, F.lit("!"), valid_check_digits[0])

    return bind(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        with_check_digit,
    )
