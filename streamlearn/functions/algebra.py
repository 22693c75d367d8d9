"""Arithmetic on numbers and on vectors held as `array<double>`."""

import json
from typing import Any

from pyspark.sql import Column, functions as F


def nested_lit(value: Any, data_type: str) -> Column:
    """Create a literal column from a nested value, such as a model's coefficients.

    `lit` sends a list to the JVM one element at a time. This sends one JSON string, which the
    optimizer constant-folds into a single literal.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-empty and all its elements are non-null and finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, is_finite), F.lit(False))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two dense vectors of equal length."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def sparse_dot(indices: Column, values: Column, dense: Column) -> Column:
    """Compute a sparse-dense dot product in time linear in the number of sparse entries."""
    return _array_sum(
        F.zip_with(indices, values, lambda index, value: dense[index] * value)
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two dense vectors of equal length."""
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. The result is in [0, 1] for any margin."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return 1.0 for a positive margin and 0.0 otherwise. Nulls are preserved."""
    return (margin > 0).cast("double")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss (in nats) for a 0/1 label without overflowing on large margins."""
    return (
        F.greatest(margin, F.lit(0.0)) - label * margin + F.log1p(F.exp(-F.abs(margin)))
    )


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns.

    Unlike `rand`, it is stable across task retries and changes in row order.
    """
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, number: acc + number)
