"""Gradient-boosted trees with isotonic calibration for a dense feature matrix of bounded size.

The training set is small at this stage and calibration refits the trees for every fold, so training
uses NumPy instead of one Spark job per level of each tree. Scoring runs in the tasks that
compute the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_FOLDS = 5
_L2_REGULARIZATION = 3.0
# Weight of the uncalibrated probability, blended in to preserve ranking where calibration is flat.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, whose leaf values sum to the positive-class log odds."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of features."""
        num_trees, num_splits = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            go_right = (
                features[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
            node = 2 * node + 1 + go_right
        return self.bias + self.leaf[tree, node - num_splits].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with a non-decreasing mapping from margins to observed positive rates."""

    trees: BoostedTrees
    margins: np.ndarray
    shares: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row of features."""
        margin = self.trees.margin(features)
        calibrated = np.interp(margin, self.margins, self.shares)
        uncalibrated = 1 / (1 + np.exp(-margin))
        return calibrated + _TIE_BREAK * np.ptp(self.shares) * (
            uncalibrated - calibrated
        )


def fit_calibrated(features: np.ndarray, labels: np.ndarray) -> CalibratedTrees:
    """Fit trees on all rows and calibrate them on out-of-fold margins."""
    fold = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    margins = np.zeros(len(labels))
    for held_out in (fold == k for k in range(_FOLDS)):
        model = fit_trees(features[~held_out], labels[~held_out])
        margins[held_out] = model.margin(features[held_out])
    return CalibratedTrees(fit_trees(features, labels), *fit_isotonic(margins, labels))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Fit histogram-based trees by second-order boosting of the logistic loss.

    Each tree uses a random half of the features.
    """
    bin_edges = np.array([_compute_bin_edges(values) for values in features.T])
    bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features.T)]
    )
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = BoostedTrees(
        bias,
        np.zeros((num_trees, 2**depth - 1), np.int64),
        np.zeros((num_trees, 2**depth - 1)),
        np.zeros((num_trees, 2**depth)),
    )
    rng = np.random.default_rng(0)
    rows = np.arange(len(labels))
    margin = np.full(len(labels), bias)
    for tree in range(num_trees):
        sampled_cols = rng.permutation(len(bin_edges))[: (len(bin_edges) + 1) // 2]
        probability = 1 / (1 + np.exp(-margin))
        residual, hessian = labels - probability, probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            split_col, split_bin = _find_best_splits(
                bins[:, sampled_cols], node, num_nodes, residual, hessian
            )
            model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = sampled_cols[
                split_col
            ]
            model.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                sampled_cols[split_col], split_bin
            ]
            node = 2 * node + (
                bins[rows, sampled_cols[split_col][node]] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, values, 2**depth) for values in (residual, hessian)
        )
        model.leaf[tree] = (
            learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        )
        margin += model.leaf[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-child bin. The final bin means no split."""
    num_features = bins.shape[1]
    histogram_index = (
        (node[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()
    residual_sum, hessian_sum = (
        np.bincount(
            histogram_index,
            np.repeat(values, num_features),
            num_nodes * num_features * _BINS,
        )
        .reshape(num_nodes, num_features, _BINS)
        .cumsum(axis=2)
        for values in (residual, hessian)
    )
    right_gain = (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
    )
    gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + right_gain
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _BINS)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its breakpoints."""
    if not len(scores):
        return np.zeros(1), np.zeros(1)
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    blocks: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while blocks and blocks[-1][2] * size >= positives * blocks[-1][3]:
            low, _, prev_positives, prev_size = blocks.pop()
            positives = positives + prev_positives
            size = size + prev_size
        blocks.append((low, high, positives, size))
    block_stats = np.array(blocks)
    return block_stats[:, :2].ravel(), np.repeat(
        block_stats[:, 2] / block_stats[:, 3], 2
    )
