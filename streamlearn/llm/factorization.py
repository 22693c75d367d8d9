"""A factorization machine (Rendle, 2010) for binary classification of sparse rows within one task.

Each feature has a linear weight and a short vector of latent factors. Co-occurring features add the
inner product of their factors, which models positive or negative pairwise interactions.
"""

from dataclasses import dataclass

import numpy as np

from streamlearn.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
)

_BATCH_ROWS = 32
_STEP_SIZES = 0.5, 0.1
_PENALTIES = 1e-4, 1e-3
_FACTOR_INIT_SCALE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored as flat arrays. `counts` is the number of feature-value pairs per row."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.counts)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        positions = concat_ranges(
            lengths_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return SparseRows(
            self.features[positions], self.values[positions], self.counts[row_indices]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-feature `terms` within each row."""
        sums = np.zeros((len(self), *terms.shape[1:]))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            terms, lengths_to_offsets(self.counts)[:-1][non_empty]
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """`weights` has one row per feature (linear weight, then factors) and a final bias row."""

    weights: np.ndarray

    @classmethod
    def untrained(
        cls, linear_weights: np.ndarray, bias: float, num_factors: int
    ) -> "FactorizationMachine":
        weights = np.random.default_rng(0).normal(
            0, _FACTOR_INIT_SCALE, (len(linear_weights) + 1, 1 + num_factors)
        )
        weights[:, 0] = [*linear_weights, bias]
        return cls(weights)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def trained(
        self, rows: SparseRows, labels: np.ndarray, epochs: int
    ) -> "FactorizationMachine":
        """Return a copy of the model trained with AdaGrad on the logistic loss."""
        model = FactorizationMachine(self.weights.copy())
        widths = 1, self.weights.shape[1] - 1
        step_sizes = np.repeat(_STEP_SIZES, widths)
        penalties = np.repeat(_PENALTIES, widths)
        grad_sq_sum = np.full_like(self.weights, 0.1)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            shuffled_indices = rng.permutation(len(rows))
            for batch in np.array_split(shuffled_indices, 1 + len(rows) // _BATCH_ROWS):
                active_ids, gradient = model._gradient(rows.take(batch), labels[batch])
                gradient += penalties * model.weights[active_ids]
                grad_sq_sum[active_ids] += gradient**2
                model.weights[active_ids] -= (
                    step_sizes * gradient / np.sqrt(grad_sq_sum[active_ids])
                )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions as (square of sum - sum of squares) / 2."""
        terms = self.weights[rows.features] * rows.values[:, None]
        sums = rows.sums(terms)
        interactions = (sums[:, 1:] ** 2).sum(axis=1) - rows.sums(
            (terms[:, 1:] ** 2).sum(axis=1)
        )
        margins = self.weights[-1, 0] + sums[:, 0] + interactions / 2
        return np.exp(-np.logaddexp(0, -margins)), terms, sums

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `weights` rows that affect the loss, and their gradients."""
        probabilities, terms, sums = self._forward(rows)
        errors = probabilities - labels
        row_ids = lengths_to_group_ids(rows.counts)
        entry_grads = sums[row_ids] - terms
        entry_grads[:, 0] = 1
        active_ids, inverse_indices = np.unique(rows.features, return_inverse=True)
        entry_grads *= (errors[row_ids] * rows.values)[:, None]
        gradient = np.zeros((len(active_ids) + 1, entry_grads.shape[1]))
        for total, column in zip(gradient.T, entry_grads.T):
            total += np.bincount(inverse_indices, column, len(total))
        gradient[-1, 0] = errors.sum()
        return np.append(active_ids, len(self.weights) - 1), gradient
