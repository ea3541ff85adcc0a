"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SPLIT_CANDIDATES = 32
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


class Split(NamedTuple):
    """Rows whose feature is at most `cut` go `below`. A branch is a split or a leaf's value."""

    feature: int
    cut: float
    below: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """The log odds of a row are `base` plus one leaf of each tree."""

    base: float
    trees: tuple[Split | float, ...]

    def log_odds(self, features: Column) -> Column:
        """Of an array of doubles, in the order of training. It should be cheap to read again."""
        values = [
            F.lit(self.base),
            *(_tree_to_column(tree, features) for tree in self.trees),
        ]
        return F.aggregate(
            F.array(*values), F.lit(0.0), lambda so_far, value: so_far + value
        )

    def log_odds_of(self, matrix: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, matrix) for tree in self.trees),
            np.full(len(matrix), self.base),
        )


def collect_sample(
    examples: DataFrame, draw: Column, max_examples: int
) -> dict[str, np.ndarray]:
    """The `max_examples` rows that come first by `draw`, with their `features` as a matrix."""
    table = examples.orderBy(draw, *examples.columns).limit(max_examples).toArrow()
    columns = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name != "features"
    }
    values = table["features"].combine_chunks().flatten().to_numpy()
    return columns | {"features": values.reshape(len(table), -1 if len(table) else 0)}


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | None = None,
    *,
    n_trees: int = 30,
    depth: int = 4,
    rate: float = 0.3,
) -> BoostedTrees:
    """Newton boosting of the log loss, with splits at feature quantiles. No rows give even odds."""
    weights = np.ones(len(labels)) if weights is None else weights
    base = float(
        np.log(((weights * labels).sum() + 1) / ((weights * (1 - labels)).sum() + 1))
    )
    if not len(labels):
        return BoostedTrees(base, ())
    cuts = [_get_split_candidates(values) for values in matrix.T]
    bins = np.array([np.searchsorted(at, values) for at, values in zip(cuts, matrix.T)])
    log_odds, trees = np.full(len(labels), base), []
    for _ in range(n_trees):
        chance = sigmoid(log_odds)
        slopes = weights * (labels - chance)
        curvatures = weights * chance * (1 - chance)
        trees.append(_grow_tree(bins, cuts, slopes, curvatures, depth, rate))
        log_odds += _predict_tree(trees[-1], matrix)
    return BoostedTrees(base, tuple(trees))


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that calibrate the log odds of held-out rows (Platt 1999)."""
    n_true = labels.sum()
    n_false = len(labels) - labels.sum()
    targets = np.where(labels, (n_true + 1) / (n_true + 2), 1 / (n_false + 2))
    design = np.column_stack([log_odds, np.ones(len(labels))])
    fitted = np.zeros(2)
    for _ in range(25):
        chance = sigmoid(design @ fitted)
        curvature = design.T @ (
            design * (chance * (1 - chance))[:, None]
        ) + 1e-3 * np.eye(2)
        fitted += np.linalg.solve(curvature, design.T @ (targets - chance))
    return float(fitted[0]), float(fitted[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sigmoid_column(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _get_split_candidates(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) > _MAX_SPLIT_CANDIDATES:
        distinct = np.unique(
            np.quantile(values, np.linspace(0, 1, _MAX_SPLIT_CANDIDATES))
        )
    return (distinct[:-1] + distinct[1:]) / 2


def _grow_tree(
    bins: np.ndarray,
    cuts: Sequence[np.ndarray],
    slopes: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    slope, curvature = slopes.sum(), curvatures.sum()
    best_gain = slope**2 / (curvature + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    best = None
    for feature, at in enumerate(cuts if depth else ()):
        below = [
            np.bincount(bins[feature], x, len(at) + 1).cumsum()[:-1]
            for x in (slopes, curvatures)
        ]
        gains = below[0] ** 2 / (below[1] + _L2_REGULARIZATION)
        gains += (slope - below[0]) ** 2 / (curvature - below[1] + _L2_REGULARIZATION)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best = (feature, int(gains.argmax()))
    if best is None:
        return float(rate * slope / (curvature + _L2_REGULARIZATION))
    feature, place = best
    sides = (bins[feature] <= place, bins[feature] > place)
    branches = (
        _grow_tree(bins[:, at], cuts, slopes[at], curvatures[at], depth - 1, rate)
        for at in sides
    )
    return Split(feature, float(cuts[feature][place]), *branches)


def _predict_tree(tree: Split | float, matrix: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_below = matrix[:, tree.feature] <= tree.cut
    return np.where(
        is_below, _predict_tree(tree.below, matrix), _predict_tree(tree.above, matrix)
    )


def _tree_to_column(tree: Split | float, features: Column) -> Column:
    if not isinstance(tree, Split):
        return F.lit(tree)
    below = _tree_to_column(tree.below, features)
    above = _tree_to_column(tree.above, features)
    return F.when(features[tree.feature] <= tree.cut, below).otherwise(above)
