"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.2
# L2 regularization on leaf values, and the minimum Hessian sum on each side of a split.
L2_PENALTY = 1.0
MIN_HESSIAN = 0.25


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_upper_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. Edges approximate the quantiles and are midpoints between observed values."""
    unique_values = np.unique(values)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= BINS:
        quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
        edges = np.unique(
            edges[np.minimum(np.searchsorted(unique_values, quantiles), len(edges) - 1)]
        )
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _build_histograms(
    histogram_indices: np.ndarray, weights: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum the weights by node, feature and bin, given the index `node * BINS + bin` for each feature and row."""
    return np.stack(
        [
            np.bincount(indices, weights, n_nodes * BINS).reshape(n_nodes, BINS)
            for indices in histogram_indices
        ],
        axis=1,
    )


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin of its left child, or the final bin if no split improves it."""
    left_gradient = gradients.cumsum(axis=2)
    left_hessian = hessians.cumsum(axis=2)
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_gradient**2 / (left_hessian + L2_PENALTY) + right_gradient**2 / (
        right_hessian + L2_PENALTY
    )
    gain[..., :-1][
        np.minimum(left_hessian, right_hessian)[..., :-1] < MIN_HESSIAN
    ] = -np.inf
    return np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), BINS)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored as arrays with one row per tree. The children of node n are 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = TREES,
        depth: int = DEPTH,
    ) -> Self:
        """Fit the trees by minimizing logistic loss. Features must be finite. With no rows, every prediction is 0.5.

        Ties between splits are broken by the lowest feature index, then by the lowest threshold.
        """
        n_samples = len(rows)
        n_internal_nodes = 2**depth - 1
        bin_edges = np.array([_bin_upper_edges(values) for values in rows.T])
        binned = np.array(
            [np.searchsorted(edges, values) for edges, values in zip(bin_edges, rows.T)]
        )
        prior = float(np.log((labels.sum() + 0.5) / (n_samples - labels.sum() + 0.5)))
        forest = cls(
            np.zeros((trees, n_internal_nodes), np.intp),
            np.zeros((trees, n_internal_nodes)),
            np.zeros((trees, n_internal_nodes + 1)),
            prior,
        )

        log_odds = np.full(n_samples, prior)
        for tree in range(trees):
            probability = sigmoid(log_odds)
            derivatives = probability - labels, probability * (1 - probability)
            node = np.zeros(n_samples, np.intp)
            for n_nodes in 2 ** np.arange(depth):
                histogram_indices = node * BINS + binned
                feature, split_bin = _find_best_splits(
                    *(
                        _build_histograms(histogram_indices, weights, n_nodes)
                        for weights in derivatives
                    )
                )
                forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
                forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], np.arange(n_samples)] > split_bin[node]
                )
            gradient, hessian = (
                np.bincount(node, weights, n_internal_nodes + 1)
                for weights in derivatives
            )
            forest.leaves[tree] = -LEARNING_RATE * gradient / (hessian + L2_PENALTY)
            log_odds += forest.leaves[tree, node]
        return forest

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability. Traversal is vectorized over rows and trees, one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row, self.features[tree, node]] > self.thresholds[tree, node])
            )
        return sigmoid(
            self.prior + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )
