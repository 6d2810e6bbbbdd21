"""Gradient-boosted trees for binary classification, fitted on a bounded sample and run as SQL."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BINS = 32
_RIDGE = 1.0
_MIN_GAIN = 1e-3
# With imbalanced classes the loss is nearly flat, and a full Newton step would overshoot.
_MAX_STEP = 4.0


class _Split(NamedTuple):
    feature: int
    threshold: float
    at_most: "_Split | float"
    above: "_Split | float"


class BoostedTrees(NamedTuple):
    """An additive model of the log-odds. Each tree is a split node or a leaf value."""

    trees: list[_Split | float]

    def probability_sql(self, features: Sequence[str]) -> str:
        """Build SQL for the positive-class probability from each feature's SQL expression."""

        def to_sql(tree: _Split | float) -> str:
            if isinstance(tree, float):
                return f"{tree!r}D"
            condition = f"{features[tree.feature]} <= {tree.threshold!r}D"
            return f"IF({condition}, {to_sql(tree.at_most)}, {to_sql(tree.above)})"

        return f"1 / (1 + exp(-({' + '.join(map(to_sql, self.trees))})))"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Minimise the weighted logistic loss with Newton steps, splitting on quantile histograms.

    The first tree is the smoothed prior, so an empty training set gives a probability of 0.5.
    """
    prior = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    if not len(labels):
        return BoostedTrees([prior])
    bin_edges = np.quantile(
        features, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(*column) for column in zip(bin_edges, features.T)]
    )
    flat_bins = bins + np.arange(len(bin_edges)) * _BINS
    log_odds = np.full(len(labels), prior)

    def cumulative_histogram(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            flat_bins[rows].ravel(),
            values.repeat(len(bin_edges)),
            len(bin_edges) * _BINS,
        )
        return sums.reshape(-1, _BINS).cumsum(axis=1)[:, :-1]

    def grow_tree(rows: np.ndarray, depth: int) -> _Split | float:
        predicted = 1 / (1 + np.exp(-log_odds[rows]))
        residuals = weights[rows] * (labels[rows] - predicted)
        hessians = weights[rows] * predicted * (1 - predicted)
        residual_sum = residuals.sum()
        hessian_sum = hessians.sum()
        if depth:
            left_residual = cumulative_histogram(rows, residuals)
            left_hessian = cumulative_histogram(rows, hessians)
            gains = (
                left_residual**2 / (left_hessian + _RIDGE)
                + (residual_sum - left_residual) ** 2
                / (hessian_sum - left_hessian + _RIDGE)
                - residual_sum**2 / (hessian_sum + _RIDGE)
            )
            feature, split_bin = divmod(int(gains.argmax()), _BINS - 1)
            if gains[feature, split_bin] > _MIN_GAIN:
                is_left = bins[rows, feature] <= split_bin
                children = grow_tree(rows[is_left], depth - 1), grow_tree(
                    rows[~is_left], depth - 1
                )
                return _Split(feature, float(bin_edges[feature, split_bin]), *children)
        newton_step = np.clip(
            residual_sum / (hessian_sum + _RIDGE), -_MAX_STEP, _MAX_STEP
        )
        leaf_value = float(learning_rate * newton_step)
        log_odds[rows] += leaf_value
        return leaf_value

    return BoostedTrees(
        [prior, *(grow_tree(np.arange(len(labels)), max_depth) for _ in range(n_trees))]
    )
