from collections import Counter
from itertools import product

import numpy as np
import pytest

from streamlearn.plans import retraining
from tests.brute_force import (
    fit_text_model,
    count_matrix,
    group_by_key,
    get_labels,
    mean_log_loss,
    sigmoid,
)
from tests.compare import collect_in_key_order, collect_by_key
from tests.dataset import MICROS_PER_SECOND
from tests.plans.test_classifiers import assert_scores_match_model

ROUND_INTERVAL = 30 * MICROS_PER_SECOND
TOPICS = ("topic-0", "topic-1")


def get_lines_before_round(data, round_id):
    lines = data.labelled_lines(TOPICS[round_id % 2])
    return [line for line in lines if line.msg_ts < round_id * ROUND_INTERVAL]


def has_both_labels(lines):
    return {line.label for line in lines} == {0, 1}


def approx_optimal_loss(lines):
    if not has_both_labels(lines):
        return None
    margins = fit_text_model(lines)(count_matrix(lines))
    return pytest.approx(mean_log_loss(margins, get_labels(lines)), abs=0.01)


def order_by_topic(df):
    return collect_in_key_order([(topic,) for topic in TOPICS], df, "topic")


def test_retrain_and_serve(run, data):
    result = collect_by_key(
        run(retraining.retrain_and_serve), "msg_partition", "msg_offset"
    )
    input_messages = data.messages("input")
    assert len(result) == len(input_messages)
    earliest_round = (
        min(row.msg_ts for row in data.records("training_messages")) // ROUND_INTERVAL
    )
    for round_id, messages in group_by_key(
        input_messages, lambda row: row.msg_ts // ROUND_INTERVAL
    ).items():
        scored = [result[row.key[1:]] for row in messages]
        assert {row.round_id for row in scored} == {round_id}
        candidate_rounds = range(round_id, earliest_round, -1)
        model_round = next(
            (
                n
                for n in candidate_rounds
                if has_both_labels(get_lines_before_round(data, n))
            ),
            None,
        )
        if model_round is None:
            assert {row[3:] for row in scored} == {(None, None, None, None)}
        else:
            lines = get_lines_before_round(data, model_round)
            assert {row[3:5] for row in scored} == {
                (TOPICS[model_round % 2], len(lines))
            }
            assert_scores_match_model(
                fit_text_model(lines), messages, scored, tolerance=0.03
            )


def test_retrain_round_log(run, data):
    records = data.records("training_messages")
    rounds = {(row.msg_ts // ROUND_INTERVAL + 1,) for row in records}
    for row in collect_in_key_order(
        rounds, run(retraining.retrain_round_log), "round_id"
    ):
        topic, lines = TOPICS[row.round_id % 2], get_lines_before_round(
            data, row.round_id
        )
        total = sum(
            r.topic == topic and r.msg_ts < row.round_id * ROUND_INTERVAL
            for r in records
        )
        assert row[1:5] == (
            topic,
            len(lines),
            total - len(lines),
            get_labels(lines).sum(),
        )
        assert row.status == ("fitted" if has_both_labels(lines) else "kept")
        assert row.log_loss == approx_optimal_loss(lines)


def test_refit_saved_definition(run, data):
    for row in order_by_topic(run(retraining.refit_saved_definition)):
        lines = data.labelled_lines(row.topic)
        assert row[1:] == (1000, 15, 0.01, len(lines), approx_optimal_loss(lines))


@pytest.mark.parametrize("seconds", [120, None])
def test_retrain_on_recent_range(spark, data, seconds):
    for row in order_by_topic(
        retraining.retrain_on_recent_range(spark, data.path, seconds)
    ):
        lines = data.labelled_lines(row.topic)
        cutoff_ts = (
            -np.inf
            if seconds is None
            else max(r.msg_ts for r in lines) - seconds * MICROS_PER_SECOND
        )
        recent = [line for line in lines if line.msg_ts >= cutoff_ts]
        older = [line for line in lines if line.msg_ts < cutoff_ts]
        assert row[1:4] == (len(recent), len(older), approx_optimal_loss(recent))
        if older:
            is_correct = (
                fit_text_model(recent)(count_matrix(older)) > 0
            ) == get_labels(older)
            assert row.older_accuracy == pytest.approx(is_correct.mean(), abs=0.05)
        else:
            assert row.older_accuracy is None


def test_prediction_flip_between_topics(run, data):
    features = count_matrix(data.messages("input"))
    pair_counts = Counter(
        zip(*(fit_text_model(data.labelled_lines(t))(features) > 0 for t in TOPICS))
    )
    result = run(retraining.prediction_flip_between_topics)
    rows = collect_in_key_order(
        product((0, 1), repeat=2), result, "prediction_0", "prediction_1"
    )
    assert sum(row.records for row in rows) == len(features)
    assert all(
        abs(row.records - pair_counts[row[:2]]) <= 0.04 * len(features) for row in rows
    )


def test_backtest_retraining(run, data):
    result = collect_by_key(run(retraining.backtest_retraining), "round_id")
    expected = {}
    for topic_index, topic in enumerate(TOPICS):
        models = {}
        for round_id, test_lines in group_by_key(
            data.labelled_lines(topic), lambda r: r.msg_ts // ROUND_INTERVAL
        ).items():
            if round_id % 2 == topic_index and has_both_labels(
                train_lines := get_lines_before_round(data, round_id)
            ):
                models[round_id], tolerance = (
                    fit_text_model(train_lines),
                    0.005 + 0.1 / len(test_lines) ** 0.5,
                )
                probabilities = (
                    sigmoid(models[m](count_matrix(test_lines)))
                    for m in (round_id, min(models))
                )
                brier_scores = (
                    np.mean((p - get_labels(test_lines)) ** 2) for p in probabilities
                )
                approx_scores = (
                    pytest.approx(score, abs=tolerance) for score in brier_scores
                )
                expected[(round_id,)] = (
                    round_id,
                    topic,
                    len(train_lines),
                    len(test_lines),
                    min(models),
                    *approx_scores,
                )
    assert {key: tuple(row) for key, row in result.items()} == expected
    baseline_rows = [row for row in result.values() if row.round_id == row.frozen_round]
    assert baseline_rows and all(
        row.fresh_error == row.frozen_error for row in baseline_rows
    )
