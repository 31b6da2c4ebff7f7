"""Histogram-based gradient-boosted trees with logistic loss, stored as three flat arrays.

Each feature is discretized into quantile bins once. Growing a tree level then needs only the gradient and Hessian sums
per node, feature and bin. See Ke et al., "LightGBM" (NeurIPS 2017), section 2.1. Every tree is complete, so the
children of node n are 2n + 1 and 2n + 2, and prediction is vectorized over all rows and trees, one level at a time.
"""

from dataclasses import dataclass

import numpy as np

# A split must reduce the loss by more than floating-point error.
_MIN_SPLIT_GAIN = 1e-9


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees, one per array row. A sample goes right if its value for a node's feature exceeds the threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        n_trees, n_internal_nodes = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Trainer for fixed-depth trees. `step` is the learning rate and `penalty` the L2 regularization on leaf values."""

    trees: int = 60
    depth: int = 4
    step: float = 0.2
    bins: int = 256
    penalty: float = 1.0

    def __post_init__(self):
        if min(self.trees, self.depth, self.step, self.bins - 1, self.penalty) <= 0:
            raise ValueError(
                "trees, depth, step and penalty must be positive, and bins at least 2"
            )

    def fit(self, values: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to finite feature values and 0/1 labels. With no training rows, it always predicts 0.5."""
        edges = np.array([self._edges(column) for column in values.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, values.T)
            ]
        )
        bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(self.trees):
            probs = _sigmoid(margins)
            features, split_bins, leaves, leaf_indices = self._grow(
                binned, labels - probs, probs * (1 - probs)
            )
            trees.append((features, edges[features, split_bins], leaves))
            margins += leaves[leaf_indices]
        return TreeEnsemble(float(bias), *map(np.array, zip(*trees)))

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Compute each bin's upper edge: the midpoint of a quantile and the next larger value, or infinity if none."""
        sorted_values = np.r_[np.sort(column), np.inf]
        quantiles = sorted_values[
            np.arange(1, self.bins + 1) * max(len(column) - 1, 0) // self.bins
        ]
        return (
            quantiles
            + sorted_values.take(
                np.searchsorted(sorted_values, quantiles, "right"), mode="clip"
            )
        ) / 2

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree and return its split features, split bins, leaf values and the leaf index of each row.

        A split bin is the highest bin assigned to the left child.
        """
        rows = np.arange(binned.shape[1])
        nodes, features, split_bins = np.zeros_like(rows), [], []
        for level in range(self.depth):
            resid_sum, hess_sum = (
                self._sums_to_bin(binned, nodes, 2**level, stat)
                for stat in (residuals, hessians)
            )
            left_score = resid_sum**2 / (hess_sum + self.penalty)
            right_score = (resid_sum[..., -1:] - resid_sum) ** 2 / (
                hess_sum[..., -1:] - hess_sum + self.penalty
            )
            gains = (left_score + right_score - left_score[..., -1:]).reshape(
                2**level, -1
            )
            # A node with insufficient gain is split after the last bin, so all its rows go left.
            best_split = np.where(
                gains.max(axis=1) > _MIN_SPLIT_GAIN, gains.argmax(axis=1), self.bins - 1
            )
            feature, split_bin = np.divmod(best_split, self.bins)
            nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
            features.append(feature)
            split_bins.append(split_bin)
        resid_sum, hess_sum = (
            np.bincount(nodes, stat, 2**self.depth) for stat in (residuals, hessians)
        )
        return (
            np.concatenate(features),
            np.concatenate(split_bins),
            self.step * resid_sum / (hess_sum + self.penalty),
            nodes,
        )

    def _sums_to_bin(
        self, binned: np.ndarray, nodes: np.ndarray, n_nodes: int, weights: np.ndarray
    ) -> np.ndarray:
        """Build the cumulative histograms for one tree level, indexed by node, feature and bin."""
        offsets = nodes * self.bins
        histograms = [
            np.bincount(offsets + bins, weights, n_nodes * self.bins).reshape(
                n_nodes, -1
            )
            for bins in binned
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
