"""K-means: cluster assignment, online updates with decay, and batch fitting.

A set of clusters is a list of records with `cluster_no`, `centre` and `weight`, sorted by
ascending `cluster_no`. Ties are always broken by the lowest `cluster_no`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.functions.algebra import nested_lit, squared_distance
from streamlearn.models import State
from streamlearn.operators import kernels
from streamlearn.operators.passes import KernelAggregator, repeated_passes
from streamlearn.operators.timeline import TimeSegment

CLUSTER_SCHEMA = (
    "cluster_no int, centre array<double>, weight double, points bigint, outcome string"
)

# Centres are sent to every task, so the number of clusters is capped.
MAX_CLUSTERS = 10_000
# A cluster is dying if its weight is below this fraction of the largest weight. The largest
# cluster is then split into two centres by adding and subtracting this relative offset.
DYING_CLUSTER_WEIGHT_RATIO = 1e-8
SPLIT_OFFSET = 1e-14
# Distance expressions are unrolled for up to this many coordinates across all centres.
# Above that, the generated method would be too long for the JVM to optimise, so a loop is used.
_MAX_UNROLLED_TERMS = 96


@dataclass(frozen=True)
class DecayConfig:
    """Exponential decay that multiplies existing weights by `decay` per `span` batches or points.

    A decay of 0 uses only the latest batch; a decay of 1 weights all history equally.
    """

    decay: float
    unit: Literal["batches", "points"] = "batches"
    span: float = 1

    def __post_init__(self):
        if (
            not 0 <= self.decay <= 1
            or self.span <= 0
            or self.unit not in ("batches", "points")
        ):
            raise ValueError(
                f"{self} needs a decay of 0 to 1 over some batches or points"
            )

    @classmethod
    def half_life(
        cls, span: float, unit: Literal["batches", "points"] = "batches"
    ) -> DecayConfig:
        """Create a config with a half-life of `span` batches or points."""
        return cls(0.5, unit, span)

    def discount(self, points: float) -> float:
        """Return the discount factor for existing weights after a batch of size `points`."""
        return self.decay ** ((points if self.unit == "points" else 1) / self.span)


def load_clusters(centres_df: DataFrame) -> State:
    """Collect clusters from a DataFrame with `cluster_no`, `centre` and `weight` columns."""
    sorted_df = centres_df.select("cluster_no", "centre", "weight").orderBy(
        "cluster_no"
    )
    clusters = [row.asDict() for row in sorted_df.take(MAX_CLUSTERS + 1)]
    if not 0 < len(clusters) <= MAX_CLUSTERS:
        raise ValueError(f"clustering needs between 1 and {MAX_CLUSTERS} centres")
    return clusters


def init_random_clusters(count: int, dimension: int, weight: float, seed: int) -> State:
    """Initialise clusters with coordinates sampled independently from a standard normal."""
    centres = np.random.default_rng(seed).standard_normal((count, dimension))
    return init_clusters_from_centres(centres.tolist(), weight)


def init_clusters_from_centres(
    centres: Sequence[Sequence[float]], weight: float
) -> State:
    """Initialise equally weighted clusters at the given centres, numbered from 0."""
    return [
        {"cluster_no": cluster_no, "centre": list(centre), "weight": weight}
        for cluster_no, centre in enumerate(centres)
    ]


def with_nearest_cluster(
    points: DataFrame, clusters: State, centres: Column | None = None
) -> DataFrame:
    """Add the `cluster_no` nearest to each row's `features`, and the `squared_distance` to it.

    Pass `centres` to supply per-row centres when the clusters change over time.
    """
    centre_matrix = _get_centres(clusters)
    num_clusters, dimension = centre_matrix.shape
    if centres is None:
        centres = nested_lit(centre_matrix.tolist(), "array<array<double>>")
    df = points.withColumn("_centres", centres)
    if centre_matrix.size <= _MAX_UNROLLED_TERMS:
        df = df.selectExpr(
            "*", *(f"nvl(features[{i}], 0D) AS _{i}" for i in range(dimension))
        )
        distance_exprs = [
            " + ".join(f"pow(_{i} - _centres[{j}][{i}], 2D)" for i in range(dimension))
            for j in range(num_clusters)
        ]
        distances = F.expr(f"array({', '.join(distance_exprs)})")
    else:
        distances = F.transform(
            "_centres", lambda c: squared_distance(F.col("features"), c)
        )
    cluster_nos = nested_lit(
        [cluster["cluster_no"] for cluster in clusters], "array<int>"
    )
    nearest_index = F.expr("int(array_position(_distances, array_min(_distances))) - 1")
    return df.withColumn("_distances", distances).select(
        *points.columns,
        cluster_nos[nearest_index].alias("cluster_no"),
        F.array_min("_distances").alias("squared_distance"),
    )


@dataclass(frozen=True)
class OnlineKMeans:
    """Online k-means that updates its clusters with one pass per batch and no shuffle.

    Each centre becomes the weighted mean of its decayed previous value and its assigned points.
    If a cluster is dying after the update, it is replaced by splitting the largest cluster.
    """

    start: State
    forgetting: DecayConfig

    state_schema = CLUSTER_SCHEMA

    def update(self, state: State, batch: DataFrame) -> State:
        (totals,) = _compute_cluster_totals(
            KernelAggregator(batch.select("features")), [state]
        )
        return _update_clusters(state, totals, self.forgetting)

    def predict(self, segment: TimeSegment[State]) -> DataFrame:
        centres = segment.pick(
            lambda state: _get_centres(state).tolist(), "array<array<double>>"
        )
        return with_nearest_cluster(segment.rows, segment.models[0], centres)


@dataclass(frozen=True)
class DecayComparison:
    """Online k-means models with different decay settings, trained in shared passes.

    Each row also has its model's mean squared distance on the batch before and after the update.
    """

    clusters: State
    rates: Sequence[DecayConfig]

    state_schema = (
        f"model_no int, cost_before double, cost_after double, {CLUSTER_SCHEMA}"
    )

    @property
    def start(self) -> State:
        return [
            {**row, "model_no": n}
            for n in range(len(self.rates))
            for row in self.clusters
        ]

    def update(self, state: State, batch: DataFrame) -> State:
        models = [
            [row for row in state if row["model_no"] == n]
            for n in range(len(self.rates))
        ]
        aggregator = KernelAggregator(batch.select("features"))
        totals_before = _compute_cluster_totals(aggregator, models)
        models = list(map(_update_clusters, models, totals_before, self.rates))
        totals_after = _compute_cluster_totals(aggregator, models)
        return [
            {
                **row,
                "model_no": n,
                "cost_before": old.mean_cost,
                "cost_after": new.mean_cost,
            }
            for n, (model, old, new) in enumerate(
                zip(models, totals_before, totals_after)
            )
            for row in model
        ]


def fit_clusters(
    points: DataFrame, starts: Sequence[State], iterations: int
) -> list[State]:
    """Run Lloyd's algorithm from each set of initial centres, sharing passes over the data.

    Empty clusters keep their centres. Each returned cluster includes its point count (as both
    `points` and `weight`) and the `mean` and `cost` of its points.
    """
    models = list(starts)
    with repeated_passes(points.select("features")) as aggregator:
        totals = _compute_cluster_totals(aggregator, models)
        for _ in range(iterations):
            updated_models = [
                [
                    {**row, "centre": mean}
                    for row, mean in zip(model, total.means(model).tolist())
                ]
                for model, total in zip(models, totals)
            ]
            if (
                updated_models == models
            ):  # Converged: further iterations would change nothing
                break
            models, totals = updated_models, _compute_cluster_totals(
                aggregator, updated_models
            )
    return [
        [
            {**row, "weight": count, "points": int(count), "mean": mean, "cost": cost}
            for row, count, mean, cost in zip(
                model,
                total.counts.tolist(),
                total.means(model).tolist(),
                total.costs.tolist(),
            )
        ]
        for model, total in zip(models, totals)
    ]


def compute_silhouette_scores(
    points: DataFrame, models: Sequence[State]
) -> list[float | None]:
    """Return the mean silhouette score of each `fit_clusters` result on its training points.

    The score is None with fewer than two non-empty clusters. Squared distances avoid pairwise
    comparisons: a point's mean distance to a cluster equals its distance to the cluster mean plus
    the cluster variance.
    """
    aggregator = KernelAggregator(points.select("features"))
    centres = _stack_cluster_field(models, "centre", np.inf)
    counts = _stack_cluster_field(models, "points", 0)
    means = _stack_cluster_field(models, "mean", np.inf)
    scatter = aggregator.total(
        partial(kernels.scatter, models=centres, means=means), counts.shape
    )
    variances = scatter / np.maximum(counts, 1)
    kernel = partial(
        kernels.silhouette_sums, clusterings=(centres, means, variances, counts)
    )
    return [
        total / sizes.sum() if np.count_nonzero(sizes) > 1 else None
        for total, sizes in zip(aggregator.total(kernel, (len(models),)), counts)
    ]


@dataclass(frozen=True)
class _ClusterTotals:
    """Per-cluster aggregates: feature sums, point counts and sums of squared distances."""

    sums: np.ndarray
    counts: np.ndarray
    costs: np.ndarray

    @property
    def mean_cost(self) -> float:
        return float(self.costs.sum() / self.counts.sum())

    def means(self, clusters: State) -> np.ndarray:
        """Return each cluster's mean, or its current centre if the cluster is empty."""
        return _compute_weighted_means(
            self.sums, self.counts, self.counts > 0, otherwise=_get_centres(clusters)
        )


def _stack_cluster_field(
    models: Sequence[State], field: str, fill_value: float
) -> np.ndarray:
    """Stack a field into an array indexed by model and cluster, padding smaller models."""
    shape = len(models), max(map(len, models)), *np.shape(models[0][0][field])
    values = np.full(shape, fill_value, float)
    for row, model in zip(values, models):
        row[: len(model)] = [cluster[field] for cluster in model]
    return values


def _compute_cluster_totals(
    aggregator: KernelAggregator, models: Sequence[State]
) -> list[_ClusterTotals]:
    centres = _stack_cluster_field(models, "centre", np.inf)
    shape = (*centres.shape[:2], centres.shape[2] + 2)
    totals = aggregator.total(partial(kernels.cluster_totals, models=centres), shape)
    totals = [total[: len(model)] for total, model in zip(totals, models)]
    return [
        _ClusterTotals(total[:, :-2], total[:, -2], total[:, -1]) for total in totals
    ]


def _update_clusters(
    clusters: State, totals: _ClusterTotals, forgetting: DecayConfig
) -> State:
    old_centres = _get_centres(clusters)
    decayed_weights = forgetting.discount(totals.counts.sum()) * np.array(
        [c["weight"] for c in clusters]
    )
    weights = decayed_weights + totals.counts
    weighted_sums = decayed_weights[:, None] * old_centres + totals.sums
    centres = _compute_weighted_means(
        weighted_sums, weights, where=totals.counts > 0, otherwise=old_centres
    )

    outcomes = ["plain"] * len(clusters)
    smallest = weights.argmin()
    largest = weights.argmax()
    if weights[smallest] < DYING_CLUSTER_WEIGHT_RATIO * weights[largest]:
        weights[[smallest, largest]] = (weights[smallest] + weights[largest]) / 2
        offset = SPLIT_OFFSET * np.maximum(np.abs(centres[largest]), 1)
        centres[smallest], centres[largest] = (
            centres[largest] - offset,
            centres[largest] + offset,
        )
        outcomes[smallest], outcomes[largest] = "revived", "split"

    return [
        {
            "cluster_no": cluster["cluster_no"],
            "centre": centres[n].tolist(),
            "weight": float(weights[n]),
            "points": int(totals.counts[n]),
            "outcome": outcomes[n],
        }
        for n, cluster in enumerate(clusters)
    ]


def _compute_weighted_means(
    sums: np.ndarray, weights: np.ndarray, where: np.ndarray, otherwise: np.ndarray
) -> np.ndarray:
    return np.divide(sums, weights[:, None], out=otherwise.copy(), where=where[:, None])


def _get_centres(clusters: State) -> np.ndarray:
    return np.array([cluster["centre"] for cluster in clusters], float)
