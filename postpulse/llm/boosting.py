"""Histogram-based gradient-boosted trees (Ke et al., "LightGBM", 2017)."""

from dataclasses import dataclass

import numpy as np

from postpulse.llm.linear import sigmoid

_BINS = 128
_L2_PENALTY = 1.0
_MIN_CHILD_WEIGHT = 0.25


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal ``depth``, stored contiguously in three flat arrays.

    Within a tree the root is node 1, and node ``i`` has the children ``2i`` and ``2i + 1``. A row
    goes to the right child if its value for the split feature exceeds the node's threshold.
    """

    depth: int
    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over all rows and trees at each level."""
        n_leaves = 1 << self.depth
        tree_offsets = np.arange(0, len(self.leaves), n_leaves)
        nodes = np.ones((len(rows), len(tree_offsets)), np.int64)
        for _ in range(self.depth):
            values = np.take_along_axis(
                rows, self.features[tree_offsets + nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_offsets + nodes])
        return sigmoid(
            self.base + self.leaves[tree_offsets + nodes - n_leaves].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> Forest:
    """Fit a forest to boolean ``labels`` by minimizing log loss. With no rows, it predicts 0.5."""
    edges = _bin_edges(rows)
    bins = np.column_stack(
        [np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)]
    )
    feature_bins = bins + _BINS * np.arange(rows.shape[1])
    n_leaves = 1 << depth
    features = np.zeros((n_trees, n_leaves), np.int64)
    thresholds, leaves = np.zeros((2, n_trees, n_leaves))

    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    for tree in range(n_trees):
        probs = sigmoid(margins)
        gradients = labels - probs
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            flat_idx = (feature_bins + edges.size * nodes[:, None]).ravel()
            shape = (n_nodes, *edges.shape)
            feature, split_bin = _best_splits(
                _histogram(flat_idx, gradients, shape),
                _histogram(flat_idx, hessians, shape),
            )
            features[tree, n_nodes : 2 * n_nodes] = feature
            thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), feature[nodes]] > split_bin[nodes]
            )
        hessian_sums = np.bincount(nodes, hessians, n_leaves)
        leaves[tree] = (
            learning_rate
            * np.bincount(nodes, gradients, n_leaves)
            / (hessian_sums + _L2_PENALTY)
        )
        margins += leaves[tree, nodes]
    return Forest(
        depth, base_margin, features.ravel(), thresholds.ravel(), leaves.ravel()
    )


def _bin_edges(rows: np.ndarray) -> np.ndarray:
    """Return each feature's upper bin edges: its quantiles, followed by infinity."""
    edges = np.full((rows.shape[1], _BINS), np.inf)
    if len(rows):
        edges[:, :-1] = np.quantile(rows, np.arange(1, _BINS) / _BINS, axis=0).T
    return edges


def _histogram(
    flat_idx: np.ndarray, values: np.ndarray, shape: tuple[int, int, int]
) -> np.ndarray:
    """Sum the per-row ``values`` by node, feature and bin."""
    return np.bincount(flat_idx, np.repeat(values, shape[1]), np.prod(shape)).reshape(
        shape
    )


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split has positive gain, the final bin is returned, which sends all rows left.
    """
    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    is_valid = np.minimum(left_hess, right_hess) >= _MIN_CHILD_WEIGHT
    is_valid[..., -1] = True
    best_idx = (
        np.where(is_valid, scores, -np.inf).reshape(len(scores), -1).argmax(axis=1)
    )
    return np.divmod(best_idx, _BINS)
