"""Detect license notices with MinHash LSH over sliding windows, verified by containment.

Templates are grouped by length, and each group's windows are sized so that any template-length span
fits entirely in one window. This gives a lower bound on the Jaccard similarity between a template
and a window that meets the containment threshold, which determines how many bands are needed to
keep false negatives unlikely. The index is broadcast to avoid shuffling the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.llm.corpus import select_id_and_text
from statmill.llm.license_texts import STANDARD_TEMPLATES, Template
from statmill.llm.sketching import band_keys
from statmill.llm.words import (
    mix64,
    generate_hash_seeds,
    hash_shingles,
    split_terms,
    iter_text_blocks,
)

_SHINGLE_WORDS = 3
_BAND_ROWS = 2
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("containment", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_RESULT_SCHEMA = (
    "doc_id bigint, "
    "matches array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)


class Match(NamedTuple):
    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
    max_template_chars: int = 8_000_000,
) -> DataFrame:
    """Return doc_id, sorted `licenses` and their `matches` in text order for each input row.

    A template matches when a single window contains at least `min_containment` of its three-word
    shingles and all of its required phrases (`marks`) intact, ignoring case and punctuation. The
    false negative probability per occurrence is at most `miss_probability`. Matches are
    struct(license, containment, start, end), with zero-based word offsets and an exclusive end.
    Matches that mostly overlap are deduplicated, preferring the most matching shingles, then the
    highest containment, then the first license by name.

    Null and empty texts have no matches, duplicate rows are preserved, empty input returns no rows,
    and other columns are ignored. Long texts are scanned in full in linear time.
    `max_template_chars` limits the size of the broadcast index.
    """
    if sum(len(template.text) for template in templates) > max_template_chars:
        raise ValueError(
            f"Templates of over {max_template_chars} characters cannot be broadcast"
        )
    index = _build_template_index(templates, min_containment, miss_probability)
    # Broadcast plain tuples so executors can deserialize them without this package installed.
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        [tuple(group) for group in index]
    )
    families = {template.license for template in templates if template.is_family}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [_TemplateGroup(*fields) for fields in broadcast_index.value]
        for block in iter_text_blocks(batches):
            verified = _scan(block["text"], groups, min_containment)
            matches = [
                _select_best_matches(doc_matches, families) for doc_matches in verified
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
                }
            )

    scanned = select_id_and_text(documents).mapInArrow(scan_partition, _RESULT_SCHEMA)
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


def compute_num_bands(similarity: float, miss_probability: float) -> int:
    """Return the LSH band count needed to meet `miss_probability` at this Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-min(similarity, 0.99) ** _BAND_ROWS)
    )


class _TemplateGroup(NamedTuple):
    """LSH index and sliding window parameters for templates of similar length.

    Each template is stored as (license, shingles, required phrases).
    """

    window: int
    stride: int
    hash_seeds: np.ndarray
    templates: list[tuple[str, np.ndarray, list[bytes]]]
    buckets: dict[int, list[int]]
    shingles: np.ndarray


def _build_template_index(
    templates: Sequence[Template], min_containment: float, miss_probability: float
) -> list[_TemplateGroup]:
    by_size = defaultdict(list)
    for template in templates:
        shingles, *phrases = _compute_shingles([template.text, *template.marks])
        entry = (
            template.license,
            np.unique(shingles),
            [phrase.tobytes() for phrase in phrases],
        )
        by_size[1 << (len(shingles) - 1).bit_length()].append(entry)
    groups = []
    for max_size, entries in sorted(by_size.items()):
        # Pad the window by 25% of the template size to allow for words inserted into a notice.
        stride = max(max_size // 2, 1)
        window_size = max_size + max_size // 4 + stride - 1
        min_size = min(len(shingles) for _, shingles, _ in entries)
        similarity = (
            min_containment
            * min_size
            / (window_size + (1 - min_containment) * min_size)
        )
        hash_seeds = generate_hash_seeds(
            _BAND_ROWS * compute_num_bands(similarity, miss_probability)
        )
        buckets = defaultdict(list)
        for template_idx, (_, shingles, _) in enumerate(entries):
            for key in _compute_band_keys(shingles, hash_seeds):
                buckets[key].append(template_idx)
        group_shingles = np.unique(
            np.concatenate([shingles for _, shingles, _ in entries])
        )
        groups.append(
            _TemplateGroup(
                window_size, stride, hash_seeds, entries, dict(buckets), group_shingles
            )
        )
    return groups


def _compute_shingles(texts: Sequence[str]) -> list[np.ndarray]:
    terms = split_terms(pa.array(texts, pa.string()))
    if (np.diff(terms.offsets) < _SHINGLE_WORDS).any():
        raise ValueError(f"A template or mark needs at least {_SHINGLE_WORDS} words")
    shingles, offsets = hash_shingles(terms, _SHINGLE_WORDS)
    return np.split(shingles, offsets[1:-1])


def _compute_band_keys(shingles: np.ndarray, hash_seeds: np.ndarray) -> list[int]:
    signature = mix64(shingles[:, None] ^ hash_seeds).min(axis=0, keepdims=True)
    return band_keys(signature, _BAND_ROWS)[0].tolist()


def _scan(
    texts: pa.Array, groups: Sequence[_TemplateGroup], min_containment: float
) -> list[dict[Match, int]]:
    """Return one dict per text, mapping each verified match to its matching shingle count."""
    shingles, offsets = hash_shingles(split_terms(texts), _SHINGLE_WORDS)
    matches = [{} for _ in range(len(texts))]
    indexed_shingles = np.concatenate(
        [np.empty(0, np.uint64), *(group.shingles for group in groups)]
    )
    hits = np.flatnonzero(
        pc.is_in(pa.array(shingles), pa.array(indexed_shingles)).to_numpy(
            zero_copy_only=False
        )
    )
    for group in groups:
        for row, start in _find_candidate_windows(
            hits[np.isin(shingles[hits], group.shingles)], offsets, group
        ):
            window = shingles[offsets[row] : offsets[row + 1]][
                start : start + group.window
            ]
            keys = _compute_band_keys(window, group.hash_seeds)
            for template_idx in {
                idx for key in keys for idx in group.buckets.get(key, ())
            }:
                name, template_shingles, phrases = group.templates[template_idx]
                if not all(phrase in window.tobytes() for phrase in phrases):
                    continue
                positions = np.flatnonzero(np.isin(window, template_shingles))
                n_shared = len(np.unique(window[positions]))
                if n_shared / len(template_shingles) >= min_containment:
                    first = start + int(positions[0])
                    end = start + int(positions[-1]) + _SHINGLE_WORDS
                    matches[row][
                        Match(name, n_shared / len(template_shingles), first, end)
                    ] = n_shared
    return matches


def _find_candidate_windows(
    hits: np.ndarray, offsets: np.ndarray, group: _TemplateGroup
) -> set[tuple[int, int]]:
    """Return (row, start) for each window that contains a hit.

    Other windows share no shingles with the templates, so they cannot collide.
    """
    rows = np.searchsorted(offsets, hits, "right") - 1
    return {
        (row, start)
        for row, position in zip(rows.tolist(), (hits - offsets[rows]).tolist())
        for start in range(
            position - position % group.stride,
            max(position - group.window, -1),
            -group.stride,
        )
    }


def _select_best_matches(matches: dict[Match, int], families: set[str]) -> list[Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda m: (-matches[m], -m.containment, m)):
        span = range(match.start, match.end)
        if 2 * len(covered_positions.intersection(span)) <= len(span):
            selected.append(match)
            covered_positions.update(span)
    superseded = {
        name
        for name in families
        for match in selected
        if match.license.startswith(f"{name}-")
    }
    selected = [match for match in selected if match.license not in superseded]
    return sorted(selected, key=lambda match: (match.start, match.license))
