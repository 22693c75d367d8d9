import math
from types import SimpleNamespace

import numpy as np

from streamlearn.plans import online_regression
from tests.brute_force import (
    get_state_as_of,
    count_matrix,
    descent_history,
    features_of,
    group_by_key,
    get_labels,
    mean_log_loss,
    sigmoid,
)
from tests.compare import assert_rows, collect_in_key_order
from tests.dataset import MICROS_PER_SECOND

ZERO_WEIGHTS = np.zeros(8)


def compute_test_margins(data, table_name, **hyperparams):
    history = descent_history(
        data.points(table_name, "training"), 8, steps=50, **hyperparams
    )
    return [
        (
            (*p.key, p.batch_id, p.label),
            get_state_as_of(history, p.batch_id, ZERO_WEIGHTS) @ p.features,
        )
        for p in data.points(table_name, "test")
    ]


def compute_learning_curve(data, table_name, **hyperparams):
    """Yield (batch_id, labels, pre-update margins, post-update margins, new weights) per batch."""
    training = data.points(table_name, "training")
    history = descent_history(training, 8, steps=10, **hyperparams)
    for batch_id, batch in group_by_key(training, lambda row: row.batch_id).items():
        features = features_of(batch)
        old_weights = get_state_as_of(history, batch_id - 1, ZERO_WEIGHTS)
        new_weights = history[batch_id]
        yield batch_id, get_labels(
            batch
        ), features @ old_weights, features @ new_weights, new_weights


def compute_final_weights(data, **hyperparams):
    history = descent_history(
        data.points("regression_lines", "training"), 8, steps=10, **hyperparams
    )
    return history[max(history)]


def test_online_linear_train_and_predict(run, data):
    expected = [
        (*fields, margin)
        for fields, margin in compute_test_margins(data, "regression_lines")
    ]
    assert_rows(run(online_regression.online_linear_train_and_predict), expected)


def test_online_logistic_train_and_predict(run, data):
    scored = compute_test_margins(data, "binary_lines", logistic=True)
    expected = [
        (*fields, sigmoid(margin), float(margin > 0)) for fields, margin in scored
    ]
    result = run(online_regression.online_logistic_train_and_predict)
    assert_rows(result, expected, tolerance=1e-12)


def test_online_linear_test_then_train(run, data):
    expected = [
        (
            batch_id,
            len(labels),
            np.mean((before - labels) ** 2),
            np.mean((after - labels) ** 2),
        )
        for batch_id, labels, before, after, _ in compute_learning_curve(
            data, "regression_lines"
        )
    ]
    assert_rows(run(online_regression.online_linear_test_then_train), expected)


def test_online_logistic_test_then_train(run, data):
    curve = compute_learning_curve(data, "binary_lines", penalty=0.01, logistic=True)
    expected = [
        (
            batch_id,
            len(labels),
            np.sum((before > 0) == labels),
            mean_log_loss(before, labels),
            mean_log_loss(after, labels),
            weights,
        )
        for batch_id, labels, before, after, weights in curve
    ]
    assert_rows(run(online_regression.online_logistic_test_then_train), expected)


def test_online_linear_step_size_comparison(run, data):
    test_points = data.points("regression_lines", "test")
    models = {pct: compute_final_weights(data, size=pct / 100) for pct in (1, 10, 50)}
    mse = {
        pct: np.mean((features_of(test_points) @ w - get_labels(test_points)) ** 2)
        for pct, w in models.items()
    }
    expected = [
        (pct, models[pct], mse[pct], pct == min(mse, key=mse.get)) for pct in models
    ]
    assert_rows(run(online_regression.online_linear_step_size_comparison), expected)


def test_sampled_gradient_regression(run, data):
    result = run(online_regression.sampled_gradient_regression)
    sampled_weights = [
        row.weight
        for row in collect_in_key_order([(n,) for n in range(8)], result, "feature_no")
    ]
    batches = group_by_key(
        data.points("regression_lines", "training"), lambda row: row.batch_id
    )
    full_weights = compute_final_weights(data)
    min_batch_size = min(map(len, batches.values()))
    assert (
        0
        < np.linalg.norm(sampled_weights - full_weights)
        <= 2 / math.sqrt(min_batch_size) * np.linalg.norm(full_weights)
    )


def test_online_text_classifier(run, data):
    batch_interval = 60 * MICROS_PER_SECOND
    lines = [
        SimpleNamespace(
            batch_id=row.msg_ts // batch_interval, label=row.label, words=row.words
        )
        for row in data.labelled_lines("topic-0")
    ]
    history = descent_history(lines, 1000, count_matrix, steps=10, logistic=True)
    expected = []
    for row in data.messages("input"):
        margin = (
            get_state_as_of(history, row.msg_ts // batch_interval, np.zeros(1000))
            @ count_matrix([row])[0]
        )
        expected.append(
            (
                *row.key[1:],
                row.msg_ts // batch_interval,
                sigmoid(margin),
                float(margin > 0),
            )
        )
    assert_rows(run(online_regression.online_text_classifier), expected)
