"""Logistic regression for the small, bounded training sets of the text classifiers."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 0.25
_MAX_ITERATIONS = 500
_NO_EVIDENCE_LOGIT = -20.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy of the matrix with a dense column appended."""
        return SparseRows(
            np.concatenate((self.rows, np.arange(self.n_rows))),
            np.concatenate((self.columns, np.full(self.n_rows, self.n_columns))),
            np.concatenate((self.values, values)),
            self.n_rows,
            self.n_columns + 1,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum. The last weight is the bias."""
        terms = self.values * weights[self.columns]
        return np.bincount(self.rows, terms, self.n_rows) + weights[-1]

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums, including a final column of ones for the bias."""
        terms = self.values * row_weights[self.rows]
        return np.append(
            np.bincount(self.columns, terms, self.n_columns), row_weights.sum()
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(margins, -40, 40)))


def fit_logistic(
    features: SparseRows, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised weights and a bias by accelerated projected gradient descent.

    ``counts`` gives the frequency of each row. Weights are constrained to be non-negative, so
    adding harmless text to a document can never lower its probability.
    """
    weights = np.zeros(features.n_columns + 1)
    n_positive = counts @ labels
    if not n_positive:
        weights[-1] = _NO_EVIDENCE_LOGIT
        return weights
    weights[-1] = np.log(n_positive / (counts.sum() - n_positive + 1))
    curvature = (
        features.column_sums(counts * features.margins(np.ones_like(weights))) / 4
        + _L2_PENALTY
    )
    lookahead = weights
    for step in range(_MAX_ITERATIONS):
        gradient = features.column_sums(
            counts * (sigmoid(features.margins(lookahead)) - labels)
        )
        gradient[:-1] += _L2_PENALTY * lookahead[:-1]
        new_weights = lookahead - gradient / curvature
        new_weights[:-1] = np.maximum(new_weights[:-1], 0)
        lookahead = new_weights + step / (step + 3) * (new_weights - weights)
        weights = new_weights
    return weights
