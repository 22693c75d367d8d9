"""Naive reference implementations of the library's algorithms. They share no code with it."""

import math
import re
import struct
from collections import Counter, defaultdict
from functools import cache

import numpy as np

WHITESPACE = " \t\n\v\f\r"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def group_by_key(rows, key):
    """Group rows by key, with the keys in ascending order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items()))


def decode(value):
    return None if value is None else value.decode(errors="replace")


def parse_labelled(text):
    """Parse a `label;words` line into (rejection reason, label, words)."""
    if text is None:
        return "null_value", None, None
    label, *rest = text.split(";")
    if not rest:
        return "no_separator", None, None
    label = label.strip(WHITESPACE)
    if not re.fullmatch("[+-]?[0-9]+", label) or not -(2**31) <= int(label) < 2**31:
        return "bad_label", None, None
    return (
        ("negative_label", None, None)
        if int(label) < 0
        else (None, int(label), rest[0])
    )


def parse_numeric(line, labelled, dimension, classes=None):
    """Parse a vector or point line by token pattern into (rejection reason, label, features)."""
    tokens = [
        token.strip(" ") for token in re.split(r"([\[\](),])", line) if token.strip(" ")
    ]
    numbers = [token for token in tokens if token not in set("[](),")]
    if not all(
        NUMBER.fullmatch(number) and math.isfinite(float(number)) for number in numbers
    ):
        return "malformed", None, None
    pattern = "".join(token if token in set("[](),") else "n" for token in tokens)
    label = None
    if labelled:
        if not (pattern.startswith("(n,") and pattern.endswith(")")):
            return "malformed", None, None
        pattern = pattern[3:-1]
        label = float(numbers.pop(0))

    nnz = len(numbers) // 2
    items = ",".join("n" * nnz)
    if numbers and pattern == f"[{','.join('n' * len(numbers))}]":
        size, entries = len(numbers), dict(enumerate(numbers))
    elif pattern == f"(n,[{items}],[{items}])" and all(
        map(str.isdigit, numbers[: nnz + 1])
    ):
        size, *indices = map(int, numbers[: nnz + 1])
        if any(a >= b for a, b in zip(indices, [*indices[1:], size])):
            return "malformed", None, None
        entries = dict(zip(indices, numbers[nnz + 1 :]))
    else:
        return "malformed", None, None
    if size != dimension:
        return "wrong_dimension", None, None
    if classes and label not in range(classes):
        return "bad_label", None, None
    return None, label, [float(entries.get(n, 0)) for n in range(size)]


def tokenize(text):
    tokens = re.split(f"[{WHITESPACE}]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


@cache
def murmur3(token):
    """Return the token's MurmurHash3 (x86, 32-bit, seed 42) as a signed integer."""

    def rotate_left(value, bits):
        value &= 0xFFFFFFFF
        return (value << bits | value >> (32 - bits)) & 0xFFFFFFFF

    def scramble(block):
        return rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 & 0xFFFFFFFF

    data, state = token.encode(), 42
    aligned_len = len(data) // 4 * 4
    for (block,) in struct.iter_unpack("<I", data[:aligned_len]):
        state = (rotate_left(state ^ scramble(block), 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    state ^= scramble(int.from_bytes(data[aligned_len:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return state - 2**32 if state >= 2**31 else state


def bucket_counts(text):
    return dict(
        sorted(Counter(murmur3(token) % 1000 for token in tokenize(text)).items())
    )


def count_matrix(rows):
    """Build the hashed term-frequency matrix of `words`, with one row per input row."""
    matrix = np.zeros((len(rows), 1000))
    for n, row in enumerate(rows):
        for bucket_no, count in bucket_counts(row.words).items():
            matrix[n, bucket_no] = count
    return matrix


def get_labels(rows):
    return np.array([row.label for row in rows], float)


def features_of(rows):
    return np.array([row.features for row in rows], float)


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def mean_log_loss(margins, labels):
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def fit_logistic(points, labels, penalty, standardize=True):
    """Fit logistic regression exactly with damped Newton steps and return a margin predictor."""
    std = points.std(axis=0, ddof=1)
    active = std > 0
    ridge = penalty * np.append(
        std[active] ** 2 if standardize else np.ones(active.sum()), 0
    )
    design = np.column_stack([points[:, active], np.ones(len(points))])

    def objective(weights):
        return mean_log_loss(design @ weights, labels) + ridge @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) / len(labels) + ridge * weights
        hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-14:
            break
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step

    def predict_margins(new_points):
        return new_points[:, active] @ weights[:-1] + weights[-1]

    predict_margins.objective = objective(weights)
    return predict_margins


def fit_text_model(rows, penalty=0.01):
    """Run `fit_logistic` on the rows' words, or return None unless both labels occur."""
    if {row.label for row in rows} != {0, 1}:
        return None
    return fit_logistic(count_matrix(rows), get_labels(rows), penalty)


def fit_softmax(points, labels, penalty, classes):
    """Fit softmax regression with Nesterov gradient descent and return a probability predictor."""
    mean = points.mean(axis=0)
    std = points.std(axis=0, ddof=1)
    active = std > 0

    def build_design_matrix(rows):
        return np.column_stack(
            [(rows - mean)[:, active] / std[active], np.ones(len(rows))]
        )

    def softmax(margins):
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return exp_margins / exp_margins.sum(axis=1, keepdims=True)

    design = build_design_matrix(points)
    targets = np.eye(classes)[labels.astype(int)]
    ridge = penalty * np.append(np.ones(active.sum()), 0)[:, None]
    step_size = 1 / (np.linalg.norm(design, 2) ** 2 / len(design) / 2 + penalty)
    momentum = (1 - math.sqrt(step_size * penalty)) / (
        1 + math.sqrt(step_size * penalty)
    )
    weights = lookahead = np.zeros((design.shape[1], classes))
    for _ in range(20_000):
        grad = (
            design.T @ (softmax(design @ lookahead) - targets) / len(design)
            + ridge * lookahead
        )
        if np.abs(grad).max() < 1e-7:
            return lambda new_points: softmax(
                build_design_matrix(new_points) @ lookahead
            )
        weights, prev_weights = lookahead - step_size * grad, weights
        lookahead = weights + momentum * (weights - prev_weights)
    raise AssertionError("the brute-force fit did not converge")


def find_nearest_centre(point, centres):
    """Return (cluster index, squared distance) for the nearest centre."""
    distances = []
    for centre in centres:
        total = 0.0
        for a, b in zip(point, centre):
            total += (a - b) * (a - b)
        distances.append(total)
    return distances.index(min(distances)), min(distances)


def kmeans_update(centres, weights, points, decay):
    """Apply one streaming k-means batch and return (centres, weights, counts, outcomes)."""
    clusters = group_by_key(
        points, lambda point: find_nearest_centre(point, centres)[0]
    )
    counts = [len(clusters.get(n, [])) for n in range(len(centres))]
    centres, outcomes = [list(centre) for centre in centres], ["plain"] * len(centres)
    for n, cluster_points in clusters.items():
        decayed = decay * weights[n]
        sums = map(math.fsum, zip(*cluster_points))
        centres[n] = [
            (decayed * c + s) / (decayed + counts[n]) for c, s in zip(centres[n], sums)
        ]
    weights = [decay * weight + count for weight, count in zip(weights, counts)]
    smallest = weights.index(min(weights))
    largest = weights.index(max(weights))
    if weights[smallest] < 1e-8 * weights[largest]:
        weights[smallest] = weights[largest] = (
            weights[smallest] + weights[largest]
        ) / 2
        centres[smallest] = [c - 1e-14 * max(abs(c), 1) for c in centres[largest]]
        centres[largest] = [c + 1e-14 * max(abs(c), 1) for c in centres[largest]]
        outcomes[smallest], outcomes[largest] = "revived", "split"
    return centres, weights, counts, outcomes


def kmeans_history(centres, weights, rows, decay_fn):
    """Return the `kmeans_update` result after each batch; `decay_fn` takes the batch size."""
    history = {}
    for batch_id, batch in group_by_key(rows, lambda row: row.batch_id).items():
        points = [row.features for row in batch]
        history[batch_id] = kmeans_update(
            centres, weights, points, decay_fn(len(points))
        )
        centres, weights = history[batch_id][:2]
    return history


def run_gradient_descent(
    weights, points, labels, steps, size=0.1, penalty=0.0, logistic=False
):
    for step in range(1, steps + 1):
        step_size = size / math.sqrt(step)
        margins = points @ weights
        errors = (sigmoid(margins) if logistic else margins) - labels
        weights = (1 - penalty * step_size) * weights - step_size * (
            errors @ points
        ) / len(points)
    return weights


def descent_history(rows, dimension, featurize=features_of, **settings):
    """Return the gradient descent weights after each batch."""
    history, weights = {}, np.zeros(dimension)
    for batch_id, batch in group_by_key(rows, lambda row: row.batch_id).items():
        weights = run_gradient_descent(
            weights, featurize(batch), get_labels(batch), **settings
        )
        history[batch_id] = weights
    return history


def get_state_as_of(history, batch_id, initial_state):
    """Return the latest state at or before `batch_id`, or `initial_state` if there is none."""
    applied_ids = [key for key in history if key <= batch_id]
    return history[max(applied_ids)] if applied_ids else initial_state
