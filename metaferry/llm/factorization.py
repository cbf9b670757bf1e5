"""A second-order factorization machine (Rendle, "Factorization Machines", 2010)."""

from typing import NamedTuple

import numpy as np

# Adam's decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

# L2 penalty on the summed loss, minimum penalty on the mean loss, and multiplier for factors.
_PENALTY = 0.3
_LEAST_PENALTY = 3e-4
_FACTOR_PENALTY = 4


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format, with at least one entry per row.

    Row ``i`` has ``values[bounds[i]:bounds[i + 1]]`` at the corresponding ``features`` indices.
    """

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices, in that order."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        entry_indices = np.repeat(
            self.bounds[row_indices] - bounds[:-1], sizes
        ) + np.arange(bounds[-1])
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], bounds
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored entry."""
        return np.add.reduceat(terms, self.bounds[:-1])


class Machine(NamedTuple):
    """A linear weight and a latent vector per feature; vector dot products weight feature pairs."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> "Machine":
        """Create a view of a matrix whose rows hold a feature's weight followed by its factors."""
        return cls(parameters[:, 0], parameters[:, 1:])

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Sum the linear and pairwise interaction terms, in time linear in a row's entries.

        The pairwise sum is half the difference between the squared sum and the sum of squares.
        """
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.logits(rows).astype(np.float64))

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> "Machine":
        """Compute the gradient of the mean logistic loss."""
        logits, terms, sums = self._forward(rows)
        sizes = np.diff(rows.bounds)
        entry_gradients = (
            np.repeat((_sigmoid(logits) - labels) / len(labels), sizes) * rows.values
        )
        other_term_sums = np.repeat(sums, sizes, axis=0) - terms

        def sum_by_feature(values):
            return np.bincount(rows.features, values, len(self.weights))

        factor_gradients = np.column_stack(
            [sum_by_feature(entry_gradients * column) for column in other_term_sums.T]
        )
        return Machine(sum_by_feature(entry_gradients), factor_gradients)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = rows.sums(terms)
        interactions = np.einsum("ij,ij->i", sums, sums) - rows.sums(
            np.einsum("ij,ij->i", terms, terms)
        )
        return (
            rows.sums(self.weights[rows.features] * rows.values) + interactions / 2,
            terms,
            sums,
        )


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int = 300,
    batch_size: int = 128,
    learning_rate: float = 0.03,
) -> Machine:
    """Minimize the logistic loss with Adam. Requires at least one row.

    L2 regularization is stronger for smaller training sets.
    """
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (n_features, 1 + rank)).astype(np.float32)
    model = Machine.of(parameters)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    l2_penalty = np.float32([1, *[_FACTOR_PENALTY] * rank]) * (
        _LEAST_PENALTY + _PENALTY / len(labels)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        gradient = np.column_stack(
            model.gradient(rows.take(batch_indices), labels[batch_indices])
        )
        gradient = gradient.astype(np.float32) + l2_penalty * parameters
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        parameters -= (
            learning_rate
            * (1 - step / (steps + 1))
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + 1e-5)
        )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
