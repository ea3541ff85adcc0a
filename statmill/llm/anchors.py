"""Minimizer-based suffix sampling for finding every duplicate byte window.

A window's anchor (its minimizer) is the short substring with the smallest hash, taking the leftmost
on ties. It depends only on the window's content, so identical windows have the same anchor at the
same offset. Adjacent windows usually share an anchor, so one suffix per anchor, together with its
left context, represents all of them.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from statmill.llm.suffix_runs import common_prefix_lengths, argsort_rows
from statmill.llm.words import mix64, generate_hash_seeds

_WORD_BYTES = 8
_POSITION_BITS = 20
_CHUNK_WINDOWS = 2**16


class Segments(NamedTuple):
    """Runs of windows in one document that share `anchor` and start at `first` through `last`."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray) -> "Segments":
        return Segments(*(column[indexer] for column in self))

    def as_windows(self) -> "Segments":
        """Expand to one segment per window, each anchored at the start of its window."""
        counts = self.last - self.first + 1
        shifts = np.repeat(self.first - (np.cumsum(counts) - counts), counts)
        starts = shifts + np.arange(len(shifts))
        return Segments(starts, starts, starts)


class Suffixes(NamedTuple):
    """Segment bytes split at the anchor and stored independently of the source text.

    `ahead` holds `n_ahead` bytes starting at the anchor. `behind` holds the preceding `n_behind`
    bytes in reverse order. Both are zero-padded. `owner` is the document id.
    """

    ahead: np.ndarray
    n_ahead: np.ndarray
    behind: np.ndarray
    n_behind: np.ndarray
    owner: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[indexer] for column in self))


def anchor_bytes(window: int) -> int:
    """Return the anchor length in bytes, about half the window size.

    This is long enough to make chance matches rare, yet short enough for many adjacent windows to
    share an anchor.
    """
    return _WORD_BYTES * max(window // (2 * _WORD_BYTES), 1)


def find_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Group each document's windows into segments. `data` holds the concatenated documents."""
    width = anchor_bytes(window)
    n_windows = len(data) - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    segment_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, n_windows, _CHUNK_WINDOWS):
        chunk = data[start : start + _CHUNK_WINDOWS + window - 1]
        minima = _sliding_minimum(
            _hash_with_positions(chunk, width), window - width + 1
        )
        is_start = (
            np.append(True, minima[1:] != minima[:-1])
            | is_boundary[start : start + len(minima)]
        )
        positions = np.flatnonzero(is_start)
        segment_starts.append(start + positions)
        anchors.append(start + (minima[positions] % 2**_POSITION_BITS).view(np.int64))
    first = np.concatenate(segment_starts)
    document_ends = offsets[np.searchsorted(offsets, first, "right")]
    last = np.minimum(
        np.append(first[1:], n_windows)[: len(first)] - 1, document_ends - window
    )
    return Segments(np.concatenate(anchors), first, last).take(first <= last)


def hash_bytes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash `length` bytes at each start offset. `length` must be at least 8."""
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        words = _words(data)
        for offset in (
            *range(0, length - _WORD_BYTES, _WORD_BYTES),
            length - _WORD_BYTES,
        ):
            hashes = mix64(hashes + words[starts + offset])
    return hashes


def extract_suffixes(
    data: np.ndarray, segments: Segments, doc_ids: np.ndarray, window: int
) -> Suffixes:
    max_lookback = max(window - anchor_bytes(window), 1)
    padded = np.concatenate(
        [np.zeros(max_lookback, np.uint8), data, np.zeros(window, np.uint8)]
    )
    n_ahead = (segments.last + window - segments.anchor).astype(np.int16)
    n_behind = (segments.anchor - segments.first).astype(np.int16)
    ahead = sliding_window_view(padded, window)[segments.anchor + max_lookback]
    behind = sliding_window_view(padded, max_lookback)[:, ::-1][segments.anchor]
    ahead *= non_padding_mask(n_ahead, window)
    behind *= non_padding_mask(n_behind, max_lookback)
    return Suffixes(ahead, n_ahead, behind, n_behind, doc_ids, segments.anchor)


def non_padding_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask of the non-padding entries in a padded byte matrix."""
    return np.arange(width, dtype=np.int16) < lengths[:, None]


def is_duplicate_segment(suffixes: Suffixes) -> np.ndarray:
    """Flag segments that have an exact duplicate with a smaller document id in `suffixes`."""
    sizes = np.column_stack([suffixes.n_ahead, suffixes.n_behind]).view(np.uint8)
    contents = np.hstack([suffixes.ahead, suffixes.behind, sizes])
    order = argsort_rows(contents)
    is_duplicate = np.empty(len(order), bool)
    is_group_start = common_prefix_lengths(contents[order]) < contents.shape[1]
    is_duplicate[order] = _has_earlier_owner(suffixes.owner[order], is_group_start)
    return is_duplicate


def find_repeated_windows(
    suffixes: Suffixes, lcp: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows that also occur in a document with a smaller id.

    Takes sorted suffixes and their longest common prefix (LCP) array. Returns the indices of the
    suffixes with duplicate windows, and the start and end byte offsets that those windows cover.

    Two windows starting `lookback` bytes before their anchors are equal if their left contexts
    match and their suffixes have a common prefix of at least `window - lookback` bytes.
    """
    n_rows = len(lcp)
    left_order = argsort_rows(suffixes.behind)
    left_lcp = common_prefix_lengths(suffixes.behind[left_order])
    min_lookback = np.full(n_rows, -1)
    max_lookback = np.full(n_rows, -1)
    for lookback in range(suffixes.n_behind.max(initial=-1) + 1):
        has_window = (lookback <= suffixes.n_behind) & (
            window - lookback <= suffixes.n_ahead
        )
        positions = np.flatnonzero(has_window[left_order])
        left_group_ids = np.cumsum(left_lcp < lookback)[positions]
        right_group_ids = np.cumsum(lcp < window - lookback)[left_order[positions]]
        keys = left_group_ids * (n_rows + 1) + right_group_ids
        order = np.argsort(keys)
        rows = left_order[positions[order]]
        duplicates = rows[
            _has_earlier_owner(
                suffixes.owner[rows], np.diff(keys[order], prepend=-1) != 0
            )
        ]
        min_lookback[duplicates[min_lookback[duplicates] < 0]] = lookback
        max_lookback[duplicates] = lookback
    # Every window of a suffix contains its anchor, so the duplicates form one contiguous range.
    rows = np.flatnonzero(max_lookback >= 0)
    anchors = suffixes.anchor[rows]
    return rows, anchors - max_lookback[rows], anchors - min_lookback[rows] + window


def _has_earlier_owner(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    if not len(doc_ids):
        return np.zeros(0, bool)
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    return doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]


def _words(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))


def _hash_with_positions(chunk: np.ndarray, width: int) -> np.ndarray:
    """Hash `width` bytes at each position and pack the position into the low bits."""
    words = _words(chunk).copy()
    count = len(chunk) - width + 1
    hashes = np.zeros(count, np.uint64)
    for offset, factor in zip(
        range(0, width, _WORD_BYTES), generate_hash_seeds(width // _WORD_BYTES) | 1
    ):
        hashes += words[offset : offset + count] * factor
    return hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        count, dtype=np.uint64
    )


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
