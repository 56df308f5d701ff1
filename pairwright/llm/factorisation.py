"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Feature i has a weight w_i and a latent vector v_i, and a feature pair has interaction weight <v_i, v_j>.
The sum over all pairs equals half of |sum x_i v_i|^2 - sum |x_i v_i|^2, so scoring a row and computing
its gradient are linear in the number of non-zero features.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pairwright.llm.batches import lengths_to_offsets, positions_in_runs

_MINIBATCH_SIZE = 64
_MIN_STEPS = 400
_INITIAL_SCALE = 0.01
# Initial sum of squared gradients for AdaGrad, so that a feature seen once does not take a full step.
_INITIAL_ACCUMULATOR = 1e-3


class SparseRows(NamedTuple):
    """CSR matrix where row ``r``'s ``inputs`` and ``values`` start at ``offsets[r]``. Rows must be non-empty."""

    offsets: np.ndarray
    inputs: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the selected rows in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = np.repeat(self.offsets[row_indices], lengths) + positions_in_runs(
            lengths
        )
        return SparseRows(
            lengths_to_offsets(lengths), self.inputs[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Return the row sums of an array with one element per stored entry."""
        return np.add.reduceat(entry_values, self.offsets[:-1])


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with one weight and one latent vector per feature. A feature that is always 1 acts as the bias."""

    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds of class 1 and its weighted factor sum, which the gradient reuses."""
        scaled_factors = self.factors[rows.inputs] * rows.values[:, None]
        factor_sums = rows.sums(scaled_factors)
        unary_terms = self.weights[rows.inputs] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", scaled_factors, scaled_factors
        )
        return (
            rows.sums(unary_terms)
            + 0.5 * np.einsum("ij,ij->i", factor_sums, factor_sums),
            factor_sums,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's predicted probability of class 1."""
        return _sigmoid(self.logits(rows)[0])

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the mean log loss gradients for their weights and factors."""
        logits, factor_sums = self.logits(rows)
        row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.offsets))
        grads = ((_sigmoid(logits) - labels) / len(labels))[row_indices] * rows.values
        features, inverse = np.unique(rows.inputs, return_inverse=True)
        factor_grads = [
            np.bincount(inverse, grads * column[row_indices])
            for column in factor_sums.T
        ]
        self_terms = (
            self.factors[features] * np.bincount(inverse, grads * rows.values)[:, None]
        )
        return features, np.column_stack(
            [np.bincount(inverse, grads), np.column_stack(factor_grads) - self_terms]
        )


def fit_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> FactorisationMachine:
    """Minimise the mean log loss with a per-feature L2 penalty, using mini-batch AdaGrad.

    Parameters of unseen features stay at zero, so with no training rows every probability is 0.5.
    """
    rng = np.random.default_rng(seed)
    parameters = np.zeros((len(penalties), 1 + rank))
    seen_features = np.flatnonzero(np.bincount(rows.inputs))
    parameters[seen_features, 1:] = rng.normal(
        0, _INITIAL_SCALE, (len(seen_features), rank)
    )
    model = FactorisationMachine(parameters[:, 0], parameters[:, 1:])
    squared_grad_sums = np.full_like(parameters, _INITIAL_ACCUMULATOR)

    steps_per_epoch = -(-len(labels) // _MINIBATCH_SIZE)
    for _ in range(max(epochs, _MIN_STEPS // steps_per_epoch) if len(labels) else 0):
        for batch in np.array_split(rng.permutation(len(labels)), steps_per_epoch):
            features, grads = model.gradients(rows.take(batch), labels[batch])
            grads += penalties[features, None] * parameters[features]
            squared_grad_sums[features] += grads**2
            parameters[features] -= (
                learning_rate * grads / np.sqrt(squared_grad_sums[features])
            )
    return FactorisationMachine(model.weights.copy(), model.factors.copy())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
