"""Task-local computation of shingle sets, similarity sketches and exact intersection sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmill.llm.words import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix64,
    generate_hash_seeds,
    hash_shingles,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16
_MATRIX_CELLS = 2**21


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, with offsets."""
    shingles, offsets = hash_shingles(split_words(pc.ascii_lower(texts)), width)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def compute_set_digests(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-independent 128-bit digest of each set, as two 64-bit columns."""
    prefix_sums = np.zeros((len(elements) + 1, 2), np.uint64)
    for column, seed in enumerate(generate_hash_seeds(2)):
        np.cumsum(mix64(elements ^ seed), out=prefix_sums[1:, column])
    return np.diff(prefix_sums[offsets], axis=0)


def fast_sketches(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute each set's fast similarity sketch (Dahlgaard, Knudsen and Thorup 2017), one per row.

    In each of `size` rounds, every element is hashed into one of `size` bins, and each bin keeps
    the minimum value from the earliest round that hit it. Another `size` rounds each assign all
    elements to a single bin, so every bin is filled. A full sketch cannot change, so its set is
    skipped in later rounds, for a total of O(n + size log size) hashes. The probability that two
    sketches match in a bin equals the sets' Jaccard similarity, and the number of matches satisfies
    Chernoff bounds.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_BIN)
    set_indices = offsets_to_parent_indices(offsets)
    active_sets = np.flatnonzero(np.diff(offsets))
    for round_index, seed in enumerate(generate_hash_seeds(2 * size)):
        if not len(active_sets):
            break
        hashes = mix64(elements + seed)
        bins = (
            ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = (hashes >> _ROUND_BITS) | np.uint64(round_index << (64 - _ROUND_BITS))
        np.minimum.at(sketches.reshape(-1), set_indices * size + bins, values)
        # Check for full sketches only periodically: a check costs as much as many small-set rounds.
        if round_index < 8 or round_index % 8 == 0:
            active_sets = active_sets[sketches[active_sets].max(axis=1) == _EMPTY_BIN]
            is_active = np.isin(set_indices, active_sets, kind="table")
            elements = elements[is_active]
            set_indices = set_indices[is_active]
    return sketches


def band_keys(sketches: np.ndarray, band_rows: int) -> np.ndarray:
    """Return an LSH key per band of `band_rows` values, seeded to avoid cross-band collisions."""
    n_bands = sketches.shape[1] // band_rows
    keys = np.broadcast_to(generate_hash_seeds(n_bands), (len(sketches), n_bands))
    for row in range(band_rows):
        keys = mix64(keys + sketches[:, row::band_rows])
    return keys.view(np.int64)


def is_similar(
    n_shared: np.ndarray, size_sum: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return whether the Jaccard similarity of two sets is at least `min_percent`.

    `n_shared` is the size of their intersection, and `size_sum` is the sum of their sizes.
    """
    return 100 * n_shared >= min_percent * (size_sum - n_shared)


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right sets."""
    common = np.intersect1d(left[0], right[0])
    sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    chunk_size = max(_MATRIX_CELLS // max(*sizes.shape, 1), 1)
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(*left, common, chunk_size),
        _iter_incidence_matrices(*right, common, chunk_size),
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _iter_incidence_matrices(
    elements: np.ndarray, offsets: np.ndarray, common: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield set-by-element incidence matrices for `common`, `chunk_size` elements at a time."""
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = offsets_to_parent_indices(offsets)[order]
    for start in range(0, len(common), chunk_size):
        chunk = common[start : start + chunk_size]
        chunk_range = slice(
            np.searchsorted(elements, chunk[0]),
            np.searchsorted(elements, chunk[-1], "right"),
        )
        columns = np.searchsorted(chunk, elements[chunk_range])
        is_match = chunk[columns] == elements[chunk_range]
        matrix = np.zeros((len(offsets) - 1, len(chunk)), np.float32)
        matrix[set_indices[chunk_range][is_match], columns[is_match]] = 1
        yield matrix


def spanning_forest(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Return a minimal edge list with the same connected components, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    forest_edges = []
    for u, v in zip(left, right):
        if (u := find_root(u)) != (v := find_root(v)):
            parents[max(u, v)] = min(u, v)
            forest_edges.append((u, v))
    return forest_edges
