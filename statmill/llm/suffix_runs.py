"""Sorted suffix runs, front-coded for the exchange and merged with a loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Suffixes
are truncated or zero-padded to a fixed width and stored as a byte matrix with one suffix per row.
LCP stands for longest common prefix; `lcp` and `lcps` variables hold its length in bytes.
"""

from collections.abc import Sequence

import numpy as np


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    return np.argsort(_as_void_scalars(strings), kind="stable")


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.int16)


def front_code(
    strings: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted rows as LCP lengths and the remaining bytes, excluding padding."""
    lcps = common_prefix_lengths(strings)
    return lcps, strings[_tail_mask(lcps, lengths, strings.shape[1])]


def front_decode(
    lcps: np.ndarray, tails: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Decode rows encoded by `front_code`. The input may be several concatenated runs."""
    strings = np.zeros((len(lcps), width), np.uint8)
    strings[_tail_mask(lcps, lengths, width)] = tails
    row_indices = np.arange(len(lcps))
    for column in range(lcps.max(initial=0)):
        source_rows = np.maximum.accumulate(np.where(lcps <= column, row_indices, 0))
        strings[:, column] = strings[source_rows, column]
    return strings


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, bounds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by `bounds` and return the sort order and its LCP lengths.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. After a
    row is emitted, the LCPs of its successor and of all losers on its path are relative to that
    row. Of two such rows, the one with the longer LCP sorts first, so no bytes need to be read.
    Bytes are compared only when the LCPs are equal, starting at the end of the common prefix.
    """
    n_rows, width = strings.shape
    # An exhausted run points to a sentinel row, whose LCP of -1 loses every comparison.
    rows = [*_as_void_scalars(strings).tolist(), b""]
    row_lcps = [*lcps.tolist(), -1]
    next_row = list(range(1, n_rows + 2))
    n_leaves = 1 << max(len(bounds) - 2, 0).bit_length()
    heads = [n_rows] * n_leaves
    for run, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            heads[run], row_lcps[start], next_row[end - 1] = start, 0, n_rows
    losers = [0] * n_leaves
    loser_lcps = [0] * n_leaves

    def replay(run: int, lcp: int, path: Sequence[int]) -> tuple[int, int]:
        for node in path:
            node_lcp = loser_lcps[node]
            if lcp < node_lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = node_lcp, lcp
            elif lcp == node_lcp >= 0:
                candidate_row = rows[heads[run]]
                node_row = rows[heads[losers[node]]]
                while (
                    node_lcp < width and candidate_row[node_lcp] == node_row[node_lcp]
                ):
                    node_lcp += 1
                loser_lcps[node] = node_lcp
                if node_lcp < width and candidate_row[node_lcp] > node_row[node_lcp]:
                    run, losers[node] = losers[node], run
        return run, lcp

    def build_tree(node: int) -> tuple[int, int]:
        if node >= n_leaves:
            return node - n_leaves, row_lcps[heads[node - n_leaves]]
        losers[node], loser_lcps[node] = build_tree(2 * node)
        return replay(*build_tree(2 * node + 1), [node])

    levels = range(1, n_leaves.bit_length())
    paths = [[(n_leaves + run) >> level for level in levels] for run in range(n_leaves)]
    order, merged_lcps = [], []
    run, lcp = build_tree(1)
    while lcp >= 0:
        order.append(heads[run])
        merged_lcps.append(lcp)
        heads[run] = row = next_row[heads[run]]
        run, lcp = replay(run, row_lcps[row], paths[run])
    return np.array(order, np.int64), np.array(merged_lcps, np.int16)


def _tail_mask(lcps: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    columns = np.arange(width, dtype=np.int16)
    return (columns >= lcps[:, None]) & (columns < lengths[:, None])


def _as_void_scalars(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel()
