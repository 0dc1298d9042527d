"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size.

Spark ML would run a job for every level of every tree. On a few megabytes of training data, that
takes a hundred times as long as the computation itself.
"""

from typing import NamedTuple

import numpy as np

BINS = 128
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
L2_REGULARIZATION = 1.0


class Tree(NamedTuple):
    """A full binary tree in heap order: node n has children 2n and 2n + 1, and the root is 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        rows = np.arange(len(features))
        node = np.ones(len(features), int)
        for _ in range(len(self.leaf).bit_length() - 1):
            node = 2 * node + (
                features[rows, self.feature[node]] > self.threshold[node]
            )
        return self.leaf[node - len(self.leaf)]


def predict_proba(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the uncalibrated probability of label 1 for each sample."""
    return 1 / (1 + np.exp(-sum(tree.values(features) for tree in trees)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    depth: int,
    learning_rate: float = 0.15,
) -> list[Tree]:
    """Fit trees sequentially, each to the negative gradient of the ensemble's logistic loss."""
    thresholds = np.array([_compute_bin_thresholds(column) for column in features.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ]
    )
    trees, margin = [], np.zeros(len(labels))
    for _ in range(rounds):
        proba = 1 / (1 + np.exp(-margin))
        tree = _fit_tree(bins, thresholds, labels - proba, proba * (1 - proba), depth)
        trees.append(tree._replace(leaf=learning_rate * tree.leaf))
        margin += trees[-1].values(features)
    return trees


def fit_isotonic_regression(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing curve to the labels with the pool adjacent violators algorithm (PAVA).

    Returns the mean score and the mean label of each pool, as two rows for interpolation.
    """
    unique_scores, score_idx = np.unique(scores, return_inverse=True)
    counts, pools = np.bincount(score_idx), []
    for pool in np.column_stack(
        (unique_scores * counts, np.bincount(score_idx, labels), counts)
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    *sums, counts = np.array(pools).T
    return sums / counts


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return bin thresholds sampled evenly from the midpoints between adjacent distinct values."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, BINS).round().astype(int)]


def _fit_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    feature, split_bin = np.zeros((2, 2**depth), int)
    rows, node = np.arange(len(bins)), np.ones(len(bins), int)
    for width in 2 ** np.arange(depth):
        histogram_idx = (
            (node[:, None] - width) * thresholds.size
            + np.arange(len(thresholds)) * BINS
            + bins
        )
        g, h = (
            np.bincount(
                histogram_idx.ravel(),
                np.repeat(values, len(thresholds)),
                width * thresholds.size,
            )
            .reshape(width, *thresholds.shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = g**2 / (h + L2_REGULARIZATION) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + L2_REGULARIZATION
        )
        best_split = gain.reshape(width, -1).argmax(axis=1)
        feature[width : 2 * width], split_bin[width : 2 * width] = np.divmod(
            best_split, BINS
        )
        node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
    g, h = (
        np.bincount(node - 2**depth, values, 2**depth)
        for values in (residuals, hessians)
    )
    return Tree(feature, thresholds[feature, split_bin], g / (h + L2_REGULARIZATION))
