"""Gradient descent on a single batch, using as few data passes as the model allows.

The three methods compute the same updates, up to floating-point rounding:

- `run_gradient_steps` scans the batch once per step and works for any model;
- `descend_on_moments` needs one pass for all steps of a linear regression;
- `descend_looking_ahead` needs about four passes for all steps of a low-dimensional logistic
  regression with unit-scale features. If the steps are too large, it degrades to one pass per step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, functions as F

from streamlearn.functions.algebra import deterministic_uniform
from streamlearn.operators import kernels
from streamlearn.operators.passes import KernelAggregator

# Half the sigmoid's maximum second derivative, rounded up. Bounds the linearization error.
_TANGENT_ERROR = 0.05
_ROUNDING_TOLERANCE = 1e-15
_MAX_LOOKAHEAD_STEPS = 64
_PASSES_TO_CONVERGE = 5


@dataclass(frozen=True)
class SGDSettings:
    """Per-batch SGD settings. The learning rate at step t (1-based) is `step_size / sqrt(t)`.

    `penalty` is the L2 weight decay applied at each step. If `sample_share` is below 1, each
    step uses a new random sample of that fraction of the batch, seeded by `seed`.
    """

    steps: int = 50
    step_size: float = 0.1
    penalty: float = 0.0
    sample_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.steps < 1 or self.step_size <= 0 or not 0 < self.sample_share <= 1:
            raise ValueError(
                f"{self} needs steps of a positive size on a share above 0, up to 1"
            )

    def step(
        self,
        weights: np.ndarray,
        step: int,
        gradient_sum: np.ndarray,
        num_points: float,
    ) -> np.ndarray:
        """Return the weights after `step` (0-based), given the gradient summed over its sample."""
        if num_points == 0:
            return weights
        learning_rate = self.step_size / math.sqrt(step + 1)
        return (
            1 - self.penalty * learning_rate
        ) * weights - learning_rate * gradient_sum / num_points

    def inputs(self, batch_df: DataFrame, *feature_columns: str) -> DataFrame:
        """Select the kernel inputs: label, features and, when sampling, a per-step sample mask.

        Sampling hashes all columns except `batch_id`, so duplicate points need a unique key to
        be sampled independently.
        """
        columns = [F.col("label").cast("double"), *feature_columns]
        if self.sample_share == 1:
            return batch_df.select(*columns)
        draws = [
            deterministic_uniform(self.seed, "_row", F.lit(step))
            for step in range(self.steps)
        ]
        sample_mask = F.array(*(draw < self.sample_share for draw in draws)).alias(
            "sampled"
        )
        row_hash = F.xxhash64(*batch_df.drop("batch_id").columns)
        return batch_df.withColumn("_row", row_hash).select(*columns, sample_mask)


def run_gradient_steps(
    weights: np.ndarray, passes: KernelAggregator, descent: SGDSettings, logistic: bool
) -> np.ndarray:
    """Run gradient descent sequentially, aggregating the gradient in one data pass per step."""
    for step in range(descent.steps):
        kernel = partial(
            kernels.gradient, weights=weights, step=step, logistic=logistic
        )
        sums = passes.total(kernel, (len(weights) + 1,))
        weights = descent.step(weights, step, sums[:-1], sums[-1])
    return weights


def compute_batch_moments(
    df: DataFrame, batch_ids: Sequence[int], dimension: int, descent: SGDSettings
) -> np.ndarray:
    """Compute each batch's sums of products, the sufficient statistics for the squared error.

    A single pass covers all batches, and the moments are additive across parts of a batch.
    """
    num_matrices = 1 if descent.sample_share == 1 else descent.steps + 1
    shape = len(batch_ids), num_matrices * math.comb(dimension + 3, 2)
    kernel = partial(
        kernels.by_batch, kernel=kernels.moments, batch_ids=list(batch_ids)
    )
    return KernelAggregator(descent.inputs(df, "features", "batch_id")).total(
        kernel, shape
    )


@np.errstate(over="ignore", invalid="ignore")
def descend_on_moments(
    weights: np.ndarray, moments: np.ndarray, descent: SGDSettings
) -> np.ndarray:
    """Run all linear regression steps from `compute_batch_moments` output, without a data scan."""
    matrices = _to_matrices(moments, len(weights))
    for step in range(descent.steps):
        gram_matrix = matrices[step % len(matrices)]
        gradient_sum = gram_matrix[:-2, :-2] @ weights - gram_matrix[:-2, -2]
        weights = descent.step(weights, step, gradient_sum, gram_matrix[-1, -1])
    return weights


@np.errstate(over="ignore", invalid="ignore")
def mean_squared_error(weights: np.ndarray, moments: np.ndarray) -> float:
    """Compute the MSE of `weights` on a batch from its `compute_batch_moments` output."""
    residual_coefs = np.append(weights, [-1, 0])
    squared_error_sum = (
        residual_coefs @ _to_matrices(moments, len(weights))[-1] @ residual_coefs
    )
    return float(np.maximum(squared_error_sum, 0) / moments[-1])


def _to_matrices(moments: np.ndarray, dimension: int) -> np.ndarray:
    row_idx, col_idx = np.triu_indices(dimension + 2)
    upper_triangles = moments.reshape(-1, len(row_idx))
    matrices = np.empty((len(upper_triangles), dimension + 2, dimension + 2))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = upper_triangles
    return matrices


@np.errstate(over="ignore", invalid="ignore")
def descend_looking_ahead(
    weights: np.ndarray, passes: KernelAggregator, descent: SGDSettings
) -> np.ndarray:
    """Solve for the full gradient descent trajectory of a logistic regression by Newton's method.

    Each pass evaluates the gradient and Hessian at an estimate of the weights before every step.
    Replaying the steps on the linearized gradients then refines the estimates. A step is accepted
    only when its linearization error bound is within the rounding tolerance. The first pending
    step starts from known weights, so each pass accepts at least one. After `_PASSES_TO_CONVERGE`
    passes, the lookahead is limited to twice the number of steps accepted by the previous pass.

    See Lim et al., "Parallelizing non-linear sequential models over the sequence length", ICLR 2024.
    """
    dimension = len(weights)
    upper_idx = np.triu_indices(dimension)
    hessian = np.empty((dimension, dimension))
    estimates = np.tile(weights, (descent.steps, 1))
    num_accepted = 0
    num_passes = 0
    lookahead = _MAX_LOOKAHEAD_STEPS
    while num_accepted < descent.steps:
        estimates[num_accepted] = weights
        window = estimates[num_accepted : num_accepted + lookahead].copy()
        kernel = partial(
            kernels.logistic_expansions, guesses=window, first_step=num_accepted
        )
        expansions = passes.total(
            kernel, (len(window), dimension + len(upper_idx[0]) + 2)
        )

        first_step = num_accepted
        current_weights = weights
        for step, (estimate, sums) in enumerate(zip(window, expansions), first_step):
            gradient_sum = sums[:dimension]
            cubed_norm_sum = sums[-2]
            num_points = sums[-1]
            within_tolerance = step == first_step
            if not within_tolerance:
                delta = current_weights - estimate
                hessian[upper_idx] = hessian.T[upper_idx] = sums[dimension:-2]
                gradient_sum = gradient_sum + hessian @ delta
                error_bound = (
                    descent.step_size
                    * _TANGENT_ERROR
                    * cubed_norm_sum
                    * (delta @ delta)
                )
                within_tolerance = (
                    error_bound
                    <= _ROUNDING_TOLERANCE * num_points * np.linalg.norm(estimate)
                )
            estimates[step] = (
                current_weights if np.isfinite(current_weights).all() else weights
            )
            current_weights = descent.step(
                current_weights, step, gradient_sum, num_points
            )
            if within_tolerance and step == num_accepted:
                weights, num_accepted = current_weights, step + 1
        num_passes += 1
        if num_passes >= _PASSES_TO_CONVERGE:
            lookahead = min(2 * (num_accepted - first_step), _MAX_LOOKAHEAD_STEPS)
    return weights
