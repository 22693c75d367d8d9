import numpy as np
import pytest

from streamlearn.operators import linear_models
from streamlearn.operators.descent import SGDSettings
from streamlearn.operators.linear_models import (
    OnlineLinearRegression,
    OnlineLogisticRegression,
)
from streamlearn.operators.passes import KernelAggregator
from tests.brute_force import run_gradient_descent

MODELS = [OnlineLinearRegression, OnlineLogisticRegression]


def batch(spark, scale=1.0):
    rng = np.random.default_rng(0)
    points = scale * rng.standard_normal((300, 4))
    labels = (points[:, 0] + scale * rng.standard_normal(300) > 0).astype(float)
    rows = list(zip(labels.tolist(), points.tolist()))
    df = spark.createDataFrame(rows, "label double, features array<double>")
    return df.coalesce(2), points, labels


def get_updated_weights(learner, df):
    return learner.update(learner.start, df)[0]["weights"]


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("sample_share", [1, 0.3])
def test_fast_paths_match_one_pass_per_step(spark, monkeypatch, model, sample_share):
    df, points, labels = batch(spark)
    learner = model(4, SGDSettings(steps=5, penalty=0.2, sample_share=sample_share))
    fast_path_weights = get_updated_weights(learner, df)
    monkeypatch.setattr(linear_models, "MAX_MOMENTS_DIMENSION", 0)
    monkeypatch.setattr(linear_models, "MAX_LOOK_AHEAD_DIMENSION", 0)
    assert get_updated_weights(learner, df) == pytest.approx(
        fast_path_weights, rel=1e-12
    )
    full_batch_weights = run_gradient_descent(
        np.zeros(4), points, labels, 5, penalty=0.2, logistic=model.logistic
    )
    assert (fast_path_weights == pytest.approx(full_batch_weights, rel=1e-12)) == (
        sample_share == 1
    )


def test_look_ahead_is_exact_on_poorly_scaled_features(spark):
    df, points, labels = batch(spark, scale=30)
    expected = run_gradient_descent(np.zeros(4), points, labels, steps=8, logistic=True)
    actual = get_updated_weights(OnlineLogisticRegression(4, SGDSettings(steps=8)), df)
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("model, most", list(zip(MODELS, (1, 6))))
def test_fifty_steps_stay_within_pass_limit(spark, monkeypatch, model, most):
    calls, original_total = [], KernelAggregator.total
    monkeypatch.setattr(
        KernelAggregator,
        "total",
        lambda *args: calls.append(args) or original_total(*args),
    )
    get_updated_weights(model(4, SGDSettings(steps=50)), batch(spark)[0])
    assert len(calls) <= most


def test_empty_sample_leaves_weights_unchanged(spark):
    learner = OnlineLinearRegression(4, SGDSettings(steps=3, sample_share=1e-12))
    assert get_updated_weights(learner, batch(spark)[0]) == [0, 0, 0, 0]


@pytest.mark.parametrize(
    "settings", [{"steps": 0}, {"step_size": 0}, {"sample_share": 1.5}]
)
def test_rejects_invalid_sgd_settings(settings):
    with pytest.raises(ValueError):
        SGDSettings(**settings)


def test_look_ahead_stops_when_ineffective(spark, monkeypatch):
    candidate_counts = []
    original_total = KernelAggregator.total

    def spy_total(aggregator, kernel, shape):
        candidate_counts.append(shape[0])
        return original_total(aggregator, kernel, shape)

    monkeypatch.setattr(KernelAggregator, "total", spy_total)
    get_updated_weights(
        OnlineLogisticRegression(4, SGDSettings(steps=30)), batch(spark, scale=30)[0]
    )
    assert len(candidate_counts) <= 30
    assert sum(candidate_counts) <= 7 * 30
