"""Sparse logistic regression for training sets of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one weight per row of this matrix."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def only_columns(self, columns: Sequence[int]) -> "SparseMatrix":
        """Return a copy with all entries outside ``columns`` set to zero."""
        mask = np.isin(self.columns, columns)
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return the horizontal concatenation of this matrix and ``dense``."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense[rows, columns]]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    l1_penalty: np.ndarray,
    l2_penalty: float = 0.01,
    n_iter: int = 500,
) -> np.ndarray:
    """Fit weights that minimise the log loss under an elastic-net penalty, with one ``l1_penalty`` per column.

    Features must be non-negative. Rows labelled NaN are ignored. Uses accelerated proximal gradient descent
    (FISTA; Beck and Teboulle, 2009), with per-column step sizes from a diagonal bound on the curvature.
    """
    is_labelled = ~np.isnan(labels)
    row_sums = features.times(np.ones(features.shape[1]))
    curvature = features.transposed_times(0.25 * is_labelled * row_sums) + l2_penalty
    weights = lookahead = np.zeros(features.shape[1])
    for step in range(n_iter):
        residuals = np.where(
            is_labelled, sigmoid(features.times(lookahead)) - labels, 0.0
        )
        updated = (
            lookahead
            - (features.transposed_times(residuals) + l2_penalty * lookahead)
            / curvature
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - l1_penalty / curvature, 0.0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return weights
