"""Plan sequence packing from the length histogram alone, so cost is independent of corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# A layout run-length encodes a sequence's pieces in order, as (length, consecutive piece count).
Layout = tuple[tuple[int, int], ...]

MAX_PATTERN_LENGTHS = 2048

_ROUNDS = 24
_STEPS_PER_ROUND = 80


def plan_layouts(
    histogram: np.ndarray, max_lengths: int = MAX_PATTERN_LENGTHS
) -> list[tuple[Layout, int]]:
    """Return layouts and repeat counts that hold exactly `histogram[n]` pieces of each length n.

    The capacity is the histogram's last index. Patterns that fill it exactly are fitted to the
    histogram and their counts rounded. Remaining pieces are packed with best-fit decreasing.
    """
    patterns = enumerate_patterns(histogram, max_lengths)
    repeats = fit_repeats(patterns, histogram)
    remaining = histogram.tolist()
    plan = []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        layout = tuple(
            Counter(length for length in patterns[index].tolist() if length).items()
        )
        count = min(
            int(repeats[index] + 0.5), *(remaining[length] // n for length, n in layout)
        )
        if count:
            plan.append((layout, count))
            for length, n in layout:
                remaining[length] -= n * count
    return plan + pack_residuals(remaining)


def enumerate_patterns(histogram: np.ndarray, max_lengths: int) -> np.ndarray:
    """Return every way to fill the capacity exactly with up to three pieces.

    Each pattern lists lengths in descending order, padded with 0. Only the `max_lengths` most
    frequent lengths are used, which bounds the number of patterns.
    """
    capacity = len(histogram) - 1
    top_lengths = np.argsort(-histogram, kind="stable")[:max_lengths]
    lengths = np.union1d(top_lengths[histogram[top_lengths] > 0], [0])
    is_usable = np.isin(np.arange(capacity + 1), lengths)
    patterns = [np.empty((0, 3), np.int64)]
    for first in lengths[3 * lengths >= capacity]:
        remaining = capacity - first
        second = lengths[
            (lengths <= min(first, remaining)) & (2 * lengths >= remaining)
        ]
        second = second[is_usable[remaining - second]]
        patterns.append(
            np.column_stack([np.full(len(second), first), second, remaining - second])
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    An active set keeps the solution sparse enough to round. Each round adds, for every length,
    a pattern along which the error falls steeply, refits, and drops the patterns that reach 0.
    """
    repeats = np.zeros(len(patterns))
    rng = np.random.default_rng(0)
    columns = np.ascontiguousarray(patterns.T)
    for _ in range(_ROUNDS):
        is_active = repeats > 0
        residuals = _compute_residuals(
            patterns[is_active], repeats[is_active], histogram
        )
        # Without random jitter, every length would be combined with the same other lengths.
        descent = residuals[columns].sum(axis=0) * rng.uniform(0.5, 1.0, len(patterns))
        for lengths in columns:
            max_descent = np.full(len(histogram), 1e-9)
            np.maximum.at(max_descent, lengths, descent)
            is_active |= descent == max_descent[lengths]
        repeats[is_active] = _run_projected_gradient(
            patterns[is_active], repeats[is_active], histogram
        )
    return repeats


def _compute_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residuals = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residuals[0] = 0
    return residuals


def _run_projected_gradient(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient steps, scaled by how many patterns share a length."""
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_size = 1.0 / length_counts[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(_STEPS_PER_ROUND):
        descent = _compute_residuals(patterns, lookahead, histogram)[patterns].sum(
            axis=1
        )
        updated = np.maximum(lookahead + step_size * descent, 0.0)
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats


def pack_residuals(histogram: list[int]) -> list[tuple[Layout, int]]:
    """Pack pieces with best-fit decreasing, updating sequences with identical layouts in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Layout, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(layout: Layout, count: int, free_space: int) -> None:
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((layout, count))

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(free_spaces, length)
            if best_fit_index == len(free_spaces):
                free_space, layout, count = capacity, (), None
            else:
                free_space = free_spaces[best_fit_index]
                layout, count = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del free_spaces[best_fit_index]
            pieces_per_bin = min(free_space // length, remaining)
            n_bins = min(remaining // pieces_per_bin, count or remaining)
            add_bins(
                (*layout, (length, pieces_per_bin)),
                n_bins,
                free_space - pieces_per_bin * length,
            )
            if count:
                add_bins(layout, count - n_bins, free_space)
            remaining -= pieces_per_bin * n_bins
    return [
        entry for free_space in free_spaces for entry in bins_by_free_space[free_space]
    ]
