"""Online linear models without an intercept, trained incrementally on batches.

Weights are initialised to zero, and each batch warm-starts from the previous batch's weights.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.functions.algebra import dot
from streamlearn.models import State
from streamlearn.operators import kernels
from streamlearn.operators.descent import (
    SGDSettings,
    compute_batch_moments,
    descend_looking_ahead,
    descend_on_moments,
    run_gradient_steps,
    mean_squared_error,
)
from streamlearn.operators.passes import KernelAggregator, repeated_passes
from streamlearn.operators.scoring import sparse_dot_product, with_scores
from streamlearn.operators.timeline import TimeSegment

# The moments and look-ahead optimisations cost O(dimension^2) per row. Models above these
# limits fall back to one pass per gradient step.
MAX_MOMENTS_DIMENSION = 128
MAX_LOOK_AHEAD_DIMENSION = 24


@dataclass(frozen=True)
class _OnlineLinearModel:
    """Base class for online linear models. If `measured` is set, each state also includes
    evaluation metrics on the batch before and after the update."""

    dimension: int
    descent: SGDSettings = SGDSettings()
    measured: bool = False

    logistic = False
    state_schema = (
        "weights array<double>, points bigint, "
        "correct_before bigint, loss_before double, loss_after double"
    )

    @property
    def start(self) -> State:
        return [{"weights": [0.0] * self.dimension}]

    def update(self, state: State, batch: DataFrame) -> State:
        old_weights = np.array(state[0]["weights"])
        with self._passes(batch) as aggregator:
            new_weights = self._descend(old_weights, aggregator)
            row = {"weights": new_weights.tolist()}
            if self.measured:
                before, after = evaluate_weights(
                    aggregator, [old_weights, new_weights], self.logistic
                )
                row |= {
                    "points": before.points,
                    "loss_before": before.loss,
                    "loss_after": after.loss,
                }
                row["correct_before"] = before.correct if self.logistic else None
        return [row]

    @contextmanager
    def _passes(self, batch: DataFrame) -> Iterator[KernelAggregator]:
        with repeated_passes(self.descent.inputs(batch, "features")) as aggregator:
            yield aggregator

    def _descend(self, weights: np.ndarray, aggregator: KernelAggregator) -> np.ndarray:
        return run_gradient_steps(weights, aggregator, self.descent, self.logistic)

    @staticmethod
    def _weights(segment: TimeSegment[State]) -> Column:
        return segment.pick(lambda state: state[0]["weights"], "array<double>")


class OnlineLinearRegression(_OnlineLinearModel):
    """Linear regression of a real-valued `label` on `features`, using squared error loss."""

    state_schema = f"{_OnlineLinearModel.state_schema}, sums array<double>"

    @property
    def learns_from_sums(self) -> bool:
        return self.dimension <= MAX_MOMENTS_DIMENSION

    def predict(self, segment: TimeSegment[State]) -> DataFrame:
        return segment.rows.withColumn(
            "prediction", dot(F.col("features"), self._weights(segment))
        )

    def update(self, state: State, batch: DataFrame) -> State:
        if self.learns_from_sums:
            return _update_from_sums(self, state, batch)
        return super().update(state, batch)

    def sums_by_batch(self, rows: DataFrame, batch_ids: Sequence[int]) -> np.ndarray:
        return compute_batch_moments(rows, batch_ids, self.dimension, self.descent)

    def update_on_sums(self, state: State, sums: np.ndarray) -> State:
        old_weights = np.array(state[0]["weights"])
        new_weights = descend_on_moments(old_weights, sums, self.descent)
        row = {"weights": new_weights.tolist(), "sums": sums.tolist()}
        if self.measured:
            old_loss, new_loss = (
                mean_squared_error(w, sums) for w in (old_weights, new_weights)
            )
            row |= {
                "points": int(sums[-1]),
                "loss_before": old_loss,
                "loss_after": new_loss,
            }
        return [row]


class OnlineLogisticRegression(_OnlineLinearModel):
    """Binary classifier that predicts a 0/1 `label` from `features`, using log loss."""

    logistic = True

    def predict(self, segment: TimeSegment[State]) -> DataFrame:
        return with_scores(segment.rows, dot(F.col("features"), self._weights(segment)))

    def _descend(self, weights: np.ndarray, aggregator: KernelAggregator) -> np.ndarray:
        if self.dimension > MAX_LOOK_AHEAD_DIMENSION:
            return super()._descend(weights, aggregator)
        return descend_looking_ahead(weights, aggregator, self.descent)


class OnlineTextClassifier(_OnlineLinearModel):
    """Logistic regression on sparse text features (`bucket_nos` and `counts`)."""

    logistic = True

    def predict(self, segment: TimeSegment[State]) -> DataFrame:
        return with_scores(segment.rows, sparse_dot_product(self._weights(segment)))

    def _passes(self, batch: DataFrame):
        return repeated_passes(self.descent.inputs(batch, "bucket_nos", "counts"))


@dataclass(frozen=True)
class StepSizeComparison:
    """Low-dimensional online linear regressions with different step sizes, trained in one pass."""

    dimension: int
    step_sizes: Sequence[float]
    steps: int

    state_schema = "step_size double, weights array<double>, sums array<double>"
    learns_from_sums = True

    @property
    def start(self) -> State:
        return [
            {"step_size": size, "weights": [0.0] * self.dimension}
            for size in self.step_sizes
        ]

    def update(self, state: State, batch: DataFrame) -> State:
        return _update_from_sums(self, state, batch)

    def sums_by_batch(self, rows: DataFrame, batch_ids: Sequence[int]) -> np.ndarray:
        return compute_batch_moments(
            rows, batch_ids, self.dimension, SGDSettings(self.steps)
        )

    def update_on_sums(self, state: State, sums: np.ndarray) -> State:
        models = []
        for model in state:
            step_size = model["step_size"]
            old_weights = np.array(model["weights"])
            weights = descend_on_moments(
                old_weights, sums, SGDSettings(self.steps, step_size)
            )
            models.append(
                {
                    "step_size": step_size,
                    "weights": weights.tolist(),
                    "sums": sums.tolist(),
                }
            )
        return models


def _update_from_sums(
    learner: OnlineLinearRegression | StepSizeComparison, state: State, batch: DataFrame
) -> State:
    (sums,) = learner.sums_by_batch(batch.withColumn("batch_id", F.lit(0)), [0])
    return learner.update_on_sums(state, sums)


@dataclass(frozen=True)
class FitMetrics:
    """Evaluation metrics: point count, mean `loss` (None if empty) and correct prediction count."""

    points: int
    loss: float | None
    correct: int

    @property
    def rank(self) -> float:
        """Sort key where lower is better. Diverged or unevaluated models rank last."""
        return math.inf if self.loss is None or math.isnan(self.loss) else self.loss


def evaluate_weights(
    aggregator: KernelAggregator, models: Sequence[Sequence[float]], logistic: bool
) -> list[FitMetrics]:
    """Evaluate multiple weight vectors on the same points in a single pass."""
    kernel = partial(kernels.losses, models=np.array(models, float), logistic=logistic)
    return [
        FitMetrics(int(count), loss_sum / count if count else None, int(correct))
        for loss_sum, correct, count in aggregator.total(
            kernel, (len(models), 3)
        ).tolist()
    ]
