"""PII detection: high-recall regexes generate candidate spans, and boosted trees classify them.

Four strict patterns with validity checks produce base spans, which are always redacted. Looser
generators produce overlapping candidates that may or may not be PII, such as each window of
consecutive groups in a digit sequence. The trees score candidates by format and context, and a
per-kind threshold calibrated on held-out examples filters them. Overlaps between accepted spans are
resolved by highest score. Each document is processed by row-level SQL expressions, with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm import boosting
from statmill.llm.arrays import bind, indices_where, prefix_scan
from statmill.llm.corpus import document_id, document_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id", "secret")
_EMAIL, _IP, _CARD, _PHONE, _ID, _SECRET = range(len(KINDS))
# Placeholder kind for a sequence of digit groups. Its subspans become candidates of matching kinds.
_NUMERIC_KIND = -1


class CandidateGenerator(NamedTuple):
    """Generates a candidate per match of `pattern`, using the `hint` regex as a cheap prefilter."""

    kind: int
    is_base: bool
    hint: str
    pattern: str


# Quantifiers are possessive and matches are anchored to the start of a run, so very long runs of
# letters or digits match in linear time without overflowing the stack.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SECRET_CHAR = "[A-Za-z0-9_+/-]"
_AT, _DOT = (rf"(?: ?[\[({{]{word}[\])}}] ?| {word} )" for word in ("at", "dot"))
_GENERATORS = (
    CandidateGenerator(
        _EMAIL,
        True,
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(_IP, True, "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator(_CARD, True, "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator(_PHONE, True, "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidateGenerator(
        _EMAIL,
        False,
        r"(?i)dot[\])} ]",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:@|{_AT})[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        _IP,
        False,
        ":",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?+[0-9a-f]{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        _NUMERIC_KIND, False, "[0-9]", r"\(?[0-9]++(?:(?:\) ?|[ ./-]\(?)[0-9]++)*+"
    ),
    CandidateGenerator(
        _SECRET,
        False,
        "[0-9]",
        rf"(?<!{_SECRET_CHAR})(?={_SECRET_CHAR}{{20}})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z]){_SECRET_CHAR}++=*+",
    ),
    CandidateGenerator(
        _SECRET, False, "[=:] ?[\"']", r"""(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
    ),
)
_NUMBER_SHAPES = {
    _CARD: r"^(?:[0-9][ ./-]?){13,19}$",
    _PHONE: r"^(?=(?:\D*+[0-9]){7,15}$)(?:\([0-9]{2,5}\) ?)?[0-9]{2,}+(?:[ ./-][0-9]{2,}+)*+$",
    _ID: r"^[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}$",
}
_MAX_GROUPS, _LEAST_DIGITS = 5, 7

_CONTEXT_CHARS = 32
# Cue words that precede a span and indicate its kind, in English, German, French and Spanish.
_CUE_PATTERNS = (
    r"mail|contact|write|reach|kontakt|courriel|correo",
    r"\bip|host|server|client|address|adresse|dirección",
    r"card|visa|amex|credit|debit|karte|carte|tarjeta",
    r"\bt[eé]l|phone|call|fax|mobil|cell|handy|appel|llam",
    r"\bssn|social security|tax ?(id|n)|passport|national id|steuer|ausweis|\bdni\b",
    r"token|secret|passw|api.?key|access.?key|bearer|credential",
    r"order|invoice|isbn|serial|\bref|tracking|\bid\b|\bsku|version|build|total"
    r"|commit|\bsha|md5|checksum|uuid|rechnung|commande|pedido",
)
# Span formats that help distinguish kinds of numbers.
_SHAPE_PATTERNS = (
    r"^\(",
    r"^0",
    r"^[3-6]",
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^(19|20)[0-9]{2}[ ./-]|^[0-9]{2}[./-][0-9]{2}[./-](19|20)",
    r"[\[{]|\([A-Za-z]|@",
    r"::",
    r"(?i)\b(com|org|net|edu|gov|de|fr|es|uk|io)$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^[0-9]{4}(?:(?:\D[0-9]{4}){3}|\D[0-9]{6}\D[0-9]{5})$",
    r"^(?:AKIA|gh[pousr]_|[sp]k[_-]|xox[a-z]-|eyJ)",
    r"[0-9]([ ./-])[0-9]+(?!\1)[ ./-][0-9]",
)
# Left and right context indicating that a span is only part of a word, number or list of numbers.
_LEFT_CONTEXT_PATTERNS = (r"[\p{L}_#=/]\z", r"[0-9](?:[./-]|\) ?)\z", r"[0-9] \z")
_RIGHT_CONTEXT_PATTERNS = (r"^(?:[\p{L}_%]|[:,][0-9])", r"^[./-][0-9]", r"^ [0-9]")
_OUTER_DIGIT_GROUPS = ("^[0-9]+", "(?<![0-9])[0-9]++$")
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, Platt scaling parameters and per-kind probability thresholds for redaction."""

    trees: boosting.BoostedTrees
    slope: float
    shift: float
    thresholds: tuple[float, ...]


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Detect and redact PII, returning doc_id, `spans` and the `redacted` text for each input row.

    Spans are struct(start, kind, end, is_base, score), sorted by start and then in `KINDS` order.
    Offsets are in code points, with the end exclusive. Base spans score 1 and may overlap each
    other; non-base spans never overlap any span. Redaction replaces each span with its kind, e.g.
    `<email>`. Null text is treated as empty, duplicate rows are preserved, empty input returns no
    rows, and other columns are ignored. Runtime is roughly linear in text length, but quadratic in
    the size of a cluster of overlapping accepted spans.
    """
    texts_df = documents.select(
        document_id().alias("doc_id"), document_text().alias("text")
    )
    scored = F.transform(
        _generate_candidates(F.col("text")), lambda span: _score_span(span, model)
    )
    accepted = F.filter(
        scored,
        lambda span: span["score"] >= F.lit(list(model.thresholds))[span["kind"]],
    )
    # Explode a single-element array so the spans are evaluated once, not once per reference.
    spans_df = texts_df.withColumn(
        "spans", F.explode(F.array(_with_kind_names(_resolve_overlaps(accepted))))
    )
    return spans_df.select(
        "doc_id",
        "spans",
        _redact_spans(F.col("text"), F.col("spans")).alias("redacted"),
    )


def train_pii_model(
    examples: DataFrame, max_examples: int = 20_000, min_precision: float = 0.99
) -> PiiModel:
    """Train on rows with `text` and ground-truth `spans`, an array of struct(kind, start, end).

    A candidate is positive if it exactly matches a ground-truth span. Up to `max_examples`
    candidates are sampled by hash, and two thirds are used to fit the trees. The rest are held out
    to calibrate them and to select, per kind, the lowest threshold of at least 0.5 that reaches
    `min_precision`. A kind that never reaches it, or has no examples, yields no non-base spans.
    """
    texts_df = examples.select(document_text().alias("text"), "spans")
    span = F.col("span")
    candidates_df = texts_df.withColumn(
        "span",
        F.explode(_drop_spans_overlapping_base(_generate_candidates(F.col("text")))),
    )

    def is_exact_match(true_span: Column) -> Column:
        is_same_kind = true_span["kind"] == F.lit(list(KINDS))[span["kind"]]
        return (
            is_same_kind
            & (true_span["start"] == span["start"])
            & (true_span["end"] == span["end"])
        )

    features_df = candidates_df.filter(~span["is_base"]).select(
        F.xxhash64("text", span["start"], span["kind"]).alias("draw"),
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("is_held_out"),
        span["kind"].alias("kind"),
        F.coalesce(F.exists("spans", is_exact_match), F.lit(False)).alias("label"),
        _extract_features(span).alias("features"),
    )
    sample = boosting.collect_sample(features_df, F.col("draw"), max_examples)
    held_out, labels = sample["is_held_out"], sample["label"].astype(np.float64)
    trees = boosting.fit_boosted_trees(
        sample["features"][~held_out], labels[~held_out], depth=6
    )
    log_odds, labels = trees.log_odds_of(sample["features"][held_out]), labels[held_out]
    slope, shift = boosting.fit_platt_scaling(log_odds, labels)
    probabilities = boosting.sigmoid(slope * log_odds + shift)
    kinds = sample["kind"][held_out]
    thresholds = (
        _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in range(len(KINDS))
    )
    return PiiModel(trees, slope, shift, tuple(thresholds))


def has_cue(text: Column) -> Column:
    """Return whether the text contains a cue word that may indicate PII."""
    return text.rlike("(?iu)" + "|".join(_CUE_PATTERNS[: len(KINDS)]))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0


def _generate_candidates(text: Column) -> Column:
    """Return candidate spans from all generators, excluding base matches that fail validation."""
    hints = sorted({generator.hint for generator in _GENERATORS})

    def run_generators(hint_matches: Column) -> Column:
        generator_spans = [
            F.when(hint_matches[hints.index(gen.hint)], _find_matches(text, gen))
            for gen in _GENERATORS
        ]
        return F.flatten(
            F.filter(F.array(*generator_spans), lambda spans: spans.isNotNull())
        )

    candidates = bind(F.array(*(text.rlike(hint) for hint in hints)), run_generators)
    valid = F.filter(candidates, lambda span: ~span["is_base"] | _is_valid(span))
    return F.flatten(
        F.transform(
            valid,
            lambda x: F.when(
                x["kind"] == _NUMERIC_KIND, _numeric_subspans(x)
            ).otherwise(F.array(x)),
        )
    )


def _numeric_subspans(span: Column) -> Column:
    """Return a candidate for each window of consecutive digit groups and each kind it matches."""

    def build_windows(groups: Column, ends: Column) -> Column:
        def concat_groups(first: Column, last: Column) -> Column:
            return F.array_join(F.slice(groups, first + 1, last - first + 1), "")

        def build_candidates(first: Column, last: Column, value: Column) -> Column:
            context_start = F.greatest(first - _CONTEXT_CHARS, F.lit(0))
            prefix = F.concat(span["before"], concat_groups(context_start, last))
            before = F.right(
                F.left(prefix, F.length(prefix) - F.length(value)),
                F.lit(_CONTEXT_CHARS),
            )
            after = F.left(F.coalesce(F.get(groups, last + 1), span["after"]), F.lit(2))
            matching_kinds = (
                F.when(value.rlike(shape), kind)
                for kind, shape in _NUMBER_SHAPES.items()
            )
            return F.transform(
                F.filter(F.array(*matching_kinds), F.isnotnull),
                lambda kind: _build_span(
                    kind, span["start"] + ends[last], False, value, before, after
                ),
            )

        def candidates_starting_at(_: Column, first: Column) -> Column:
            def candidates_ending_at(last: Column) -> Column:
                value = F.btrim(concat_groups(first, last), F.lit(" ./)-"))
                return bind(value, lambda bound: build_candidates(first, last, bound))

            last_indices = F.sequence(
                first, F.least(first + _MAX_GROUPS, F.size(groups)) - 1
            )
            return F.flatten(F.transform(last_indices, candidates_ending_at))

        return F.flatten(F.transform(groups, candidates_starting_at))

    def build_subspans(groups: Column) -> Column:
        ends = prefix_scan(F.transform(groups, F.length), lambda acc, x: acc + x)
        return bind(ends, lambda bound: build_windows(groups, bound))

    has_min_length = F.length(span["value"]) >= _LEAST_DIGITS
    subspans = bind(
        F.regexp_extract_all(span["value"], F.lit(r"\D*+[0-9]++"), 0), build_subspans
    )
    return F.when(has_min_length, subspans).otherwise(F.array())


def _build_span(
    kind: Column,
    end: Column,
    is_base: bool,
    value: Column,
    before: Column,
    after: Column,
) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"),
        kind.alias("kind"),
        end.alias("end"),
        F.lit(is_base).alias("is_base"),
        value.alias("value"),
        before.alias("before"),
        after.alias("after"),
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return matching spans, or null if none. Offsets are prefix sums of gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(_CONTEXT_CHARS))
            after = F.left(gaps[i + 1], F.lit(2))
            return _build_span(
                F.lit(generator.kind), end, generator.is_base, matches[i], before, after
            )

        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, lambda acc, x: acc + x), to_span)

    def build_spans_or_null(matches: Column) -> Column:
        spans = bind(
            F.split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return bind(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_or_null
    )


def _is_valid(span: Column) -> Column:
    kind, digits = span["kind"], _extract_digits(span)
    return (
        F.when(kind == _IP, span["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(
            kind == _CARD,
            F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        )
        .when(kind == _PHONE, F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]+", "")


def _extract_features(span: Column) -> Column:
    value, before = span["value"], span["before"]
    features = [
        span["kind"],
        F.length(value),
        F.length(_extract_digits(span)),
        F.call_function("luhn_check", _extract_digits(span)),
        *(
            F.regexp_count(value, F.lit(separator))
            for separator in ("[ ./:-]+", r"\.", ":", " ")
        ),
        *(F.length(F.regexp_extract(value, group, 0)) for group in _OUTER_DIGIT_GROUPS),
        *(value.rlike(shape) for shape in _SHAPE_PATTERNS),
        *map(before.rlike, _LEFT_CONTEXT_PATTERNS),
        *map(span["after"].rlike, _RIGHT_CONTEXT_PATTERNS),
        F.coalesce(
            *(
                F.when(
                    span["kind"] == kind, before.rlike(f"(?iu){_CUE_PATTERNS[kind]}")
                )
                for kind in range(len(KINDS))
            )
        ),
        before.rlike(f"(?iu){_CUE_PATTERNS[-1]}"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _score_span(span: Column, model: PiiModel) -> Column:
    probability = boosting.sigmoid_column(
        model.slope * bind(_extract_features(span), model.trees.log_odds) + model.shift
    )
    # Only base spans score 1, so a threshold of 1 rejects all other candidates.
    score = F.when(span["is_base"], 1.0).otherwise(F.least(probability, F.lit(0.9999)))
    return span.dropFields("value", "before", "after").withField("score", score)


def _drop_spans_overlapping_base(spans: Column) -> Column:
    """Sort the spans and drop non-base spans that overlap a base span."""

    def drop_overlapping(sorted_spans: Column) -> Column:
        max_base_ends = prefix_scan(
            F.transform(sorted_spans, lambda x: F.when(x["is_base"], x["end"])),
            F.greatest,
        )
        base_starts = F.transform(
            F.reverse(sorted_spans), lambda x: F.when(x["is_base"], x["start"])
        )
        spans_with_bounds = F.arrays_zip(
            sorted_spans.alias("span"),
            max_base_ends.alias("after"),
            F.reverse(prefix_scan(base_starts, F.least)).alias("before"),
        )

        def should_keep(x: Column) -> Column:
            span = x["span"]
            overlaps = (x["after"] > span["start"]) | (x["before"] < span["end"])
            return span["is_base"] | ~F.coalesce(overlaps, F.lit(False))

        return F.filter(spans_with_bounds, should_keep)["span"]

    return bind(F.sort_array(spans), drop_overlapping)


def _resolve_overlaps(spans: Column) -> Column:
    """Drop non-base spans that overlap a base span or a retained span with a higher score.

    Each cluster of overlapping spans is resolved independently. Ties go to the longer span, then
    the earlier one.
    """

    def with_sort_key(span: Column) -> Column:
        return F.struct(-span["score"], span["start"] - span["end"], span.alias("span"))

    def append_if_no_conflict(acc: Column, span: Column) -> Column:
        overlaps = F.exists(
            acc, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"])
        )
        return F.when(
            span["is_base"] | ~overlaps, F.concat(acc, F.array(span))
        ).otherwise(acc)

    def resolve_cluster(cluster: Column) -> Column:
        ranked_spans = F.sort_array(F.transform(cluster, with_sort_key))["span"]
        return bind(
            ranked_spans,
            lambda x: F.aggregate(x, F.slice(x, 1, 0), append_if_no_conflict),
        )

    def cluster_and_resolve(sorted_spans: Column) -> Column:
        def find_cluster_starts(max_ends: Column) -> Column:
            gaps = F.transform(
                sorted_spans,
                lambda span, i: _max_end_before(max_ends, i) <= span["start"],
            )
            return indices_where(gaps, lambda is_gap: is_gap)

        def resolve_clusters(starts: Column) -> Column:
            def resolve_cluster_at(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(sorted_spans))
                return resolve_cluster(F.slice(sorted_spans, start + 1, end - start))

            return F.flatten(F.transform(starts, resolve_cluster_at))

        return bind(
            bind(prefix_scan(sorted_spans["end"], F.greatest), find_cluster_starts),
            resolve_clusters,
        )

    return F.sort_array(bind(_drop_spans_overlapping_base(spans), cluster_and_resolve))


def _with_kind_names(spans: Column) -> Column:
    return F.transform(
        spans, lambda span: span.withField("kind", F.lit(list(KINDS))[span["kind"]])
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `<kind>` placeholder.

    Slices a character array, because each substring call would rescan the text.
    """

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def redact_segment(span: Column, i: Column) -> Column:
            return F.concat(
                slice_text(_max_end_before(max_ends, i), span["start"]),
                F.lit("<"),
                span["kind"],
                F.lit(">"),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = bind(
        F.split(text, ""),
        lambda characters: bind(max_ends, lambda ends: replace_spans(characters, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _max_end_before(max_ends: Column, i: Column) -> Column:
    """Return the maximum end offset of the spans before index `i`, or 0 if there are none."""
    return F.coalesce(F.get(max_ends, i - 1), F.lit(0))
