"""Logistic regression over sparse word features, for a bounded sample of examples.

Features are scaled by their log-count ratios first (Wang and Manning, "Baselines and Bigrams",
2012), so a few discriminative words can determine the prediction even in a long text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Critical value of the likelihood-ratio test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_NEWTON_STEPS = 25
_CONJUGATE_GRADIENT_STEPS = 30
_ENTRIES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def where(self, mask: np.ndarray) -> "SparseRows":
        indices = np.flatnonzero(mask)
        return SparseRows(
            self.rows[indices], self.columns[indices], self.values[indices], self.shape
        )

    def column_counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the entries in each column over the rows selected by ``row_mask``."""
        counts = np.zeros(self.shape[1], np.int32)
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            np.add.at(
                counts, self.columns[batch][row_mask[self.rows[batch]]], np.int32(1)
            )
        return counts

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights for selected sparse ``columns``, all dense inputs and a bias."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def predict(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        has_weight = np.zeros(sparse.shape[1], bool)
        has_weight[self.columns] = True
        selected = sparse.where(has_weight[sparse.columns])
        terms = (
            selected.values
            * self.weights[np.searchsorted(self.columns, selected.columns)]
        )
        sparse_margins = np.bincount(selected.rows, terms, sparse.shape[0])
        return sigmoid(sparse_margins + dense @ self.dense_weights + self.bias)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    is_used: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression to boolean ``labels``, using only the rows marked ``is_used``."""
    if not (labels & is_used).any():
        return LinearModel(
            np.empty(0, int), np.empty(0), np.zeros(dense.shape[1]), -np.inf
        )
    scale = _log_count_ratios(sparse, labels & is_used, ~labels & is_used)
    columns = np.flatnonzero(scale)
    selected = sparse.where((scale != 0)[sparse.columns])
    word_features = SparseRows(
        selected.rows.astype(np.int64),
        np.searchsorted(columns, selected.columns),
        selected.values * scale[selected.columns],
        (len(labels), len(columns)),
    )
    dense_with_bias = np.column_stack((dense, np.ones(len(labels))))
    n = len(columns)
    weights = _minimise_log_loss(
        lambda w: word_features.times(w[:n]) + dense_with_bias @ w[n:],
        lambda r: np.concatenate(
            (word_features.transposed_times(r), r @ dense_with_bias)
        ),
        labels,
        is_used,
        penalty,
    )
    return LinearModel(
        columns, weights[:n] * scale[columns], weights[n:-1], weights[-1]
    )


def _log_count_ratios(sparse: SparseRows, *class_masks: np.ndarray) -> np.ndarray:
    """Return each column's log-count ratio (first class over second), or 0 if not significant."""
    counts = [sparse.column_counts(mask) for mask in class_masks]
    candidate_cols = np.flatnonzero(sum(counts) > 1)
    doc_freqs = np.stack([count[candidate_cols] for count in counts])
    class_sizes = np.array([[mask.sum()] for mask in class_masks])

    g_statistic = np.zeros(len(candidate_cols))
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = observed.sum(axis=0) * class_sizes / max(class_sizes.sum(), 1)
        g_statistic += 2 * (
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
        ).sum(axis=0)
    rates = (doc_freqs + (class_sizes + 1) / (class_sizes.sum() + 2)) / (
        class_sizes + 1
    )
    ratios = np.zeros(sparse.shape[1])
    ratios[candidate_cols] = np.log(rates[0] / rates[1]) * (
        g_statistic >= _CHI_SQUARED_THRESHOLD
    )
    return ratios


def _minimise_log_loss(
    matvec: Callable,
    rmatvec: Callable,
    labels: np.ndarray,
    is_used: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise the L2-regularised log loss with Newton's method.

    ``matvec`` and ``rmatvec`` multiply a vector by the feature matrix and by its transpose.
    """

    def loss(weights: np.ndarray) -> float:
        margins = matvec(weights) * np.where(labels, -1, 1)
        return np.logaddexp(0, margins) @ is_used + penalty / 2 * weights @ weights

    weights = np.zeros_like(rmatvec(np.zeros(len(labels))), float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(matvec(weights))
        gradient = rmatvec((probs - labels) * is_used) + penalty * weights
        if np.abs(gradient).max() < 1e-2:
            break
        step = _newton_step(
            matvec, rmatvec, probs * (1 - probs) * is_used, penalty, gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _newton_step(
    matvec: Callable,
    rmatvec: Callable,
    variances: np.ndarray,
    penalty: float,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        hessian_product = rmatvec(variances * matvec(direction)) + penalty * direction
        residual_norm_sq = residual @ residual
        alpha = residual_norm_sq / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        if residual @ residual < 1e-2 * (gradient @ gradient):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
