"""A second-order factorisation machine over sparse rows. See Rendle, "Factorization Machines" (ICDM 2010)."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from arenamart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from arenamart.llm.labels import sigmoid

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix of flat `features` and `values`. Rows must be non-empty, with no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        flat_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.features[flat_indices], self.values[flat_indices], self.lengths[rows]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, lengths_to_offsets(self.lengths)[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier. `parameters` has one column per feature: its linear weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        rank: int,
        steps: int,
    ) -> Self:
        """Minimise the logistic loss with Adam and per-feature L2 penalties. With no rows, all log-odds are 0."""
        model = cls(np.zeros((1 + rank, len(l2_penalties))))
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        parameters = model.parameters
        parameters[1:] = rng.normal(0, 0.01, parameters[1:].shape)
        first_moment, second_moment = np.zeros((2, *parameters.shape))
        for step in range(1, steps + 1):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            gradient = (
                model.gradient(rows.take(batch), labels[batch])
                + l2_penalties * parameters
            )
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARES_MOMENTUM) * (gradient**2 - second_moment)
            gradient_rms = np.sqrt(second_moment / (1 - _SQUARES_MOMENTUM**step)) + 1e-8
            parameters -= (
                _LEARNING_RATE
                * (1 - step / steps)
                / (1 - _MOMENTUM**step)
                * first_moment
                / gradient_rms
            )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log-odds. Pairwise interactions take linear time: (sum(vx)^2 - sum((vx)^2)) / 2 per factor."""
        weights = self.parameters[0]
        factors = self.parameters[1:]
        factor_sums = rows.row_sums(factors.take(rows.features, axis=1) * rows.values)
        sum_of_squares = rows.row_sums(
            (factors**2).sum(axis=0).take(rows.features) * rows.values**2
        )
        return (
            rows.row_sums(weights.take(rows.features) * rows.values)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        )

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to `parameters`."""
        row_indices = lengths_to_row_indices(rows.lengths)
        weight_grads = (
            (sigmoid(self.log_odds(rows)) - labels)[row_indices]
            * rows.values
            / len(labels)
        )
        terms = self.parameters[1:].take(rows.features, axis=1) * rows.values
        other_term_sums = rows.row_sums(terms).take(row_indices, axis=1) - terms
        num_features = self.parameters.shape[1]
        return np.stack(
            [
                np.bincount(rows.features, grads, num_features)
                for grads in (weight_grads, *(weight_grads * other_term_sums))
            ]
        )
