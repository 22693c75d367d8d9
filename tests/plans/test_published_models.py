from collections import Counter

import numpy as np
import pytest

from streamlearn.plans import published_models
from tests.brute_force import (
    group_by_key,
    get_labels,
    mean_log_loss,
    murmur3,
    sigmoid,
    tokenize,
)
from tests.compare import assert_quantile, assert_rows, collect_in_key_order
from tests.dataset import MICROS_PER_SECOND


def margins(model, rows):
    return np.array([model.margin(row.words) for row in rows])


def test_score_by_coefficients(run, data):
    model = data.models[-1]
    expected = [
        (
            (row.id, model.version, None, None, None)
            if row.text is None
            else (
                row.id,
                model.version,
                model.margin(row.text),
                *model.scores(row.text),
            )
        )
        for row in data.rows("unlabelled_texts")
    ]
    assert_rows(run(published_models.score_by_coefficients), expected)


def test_serve_newest_committed_model(run, data):
    expected = []
    for row in data.messages("input"):
        committed = [model for model in data.models if model.committed_at <= row.msg_ts]
        scores = (
            (committed[-1].version, *committed[-1].scores(row.words))
            if committed
            else (None,) * 3
        )
        expected.append((*row.key[1:], *scores))
    assert_rows(run(published_models.serve_newest_committed_model), expected)


def test_rescore_and_upsert(run, data):
    old_model = data.models[0]
    new_model = data.models[-1]
    pre_commit_rows = [
        row for row in data.messages() if row.msg_ts < new_model.committed_at
    ]
    scores_by_key = {
        row.key: (old_model.version, *old_model.scores(row.words), None)
        for row in pre_commit_rows
    }
    for row in data.messages("input"):
        previous_prediction = (
            scores_by_key[row.key][2] if row.key in scores_by_key else None
        )
        scores_by_key[row.key] = (
            new_model.version,
            *new_model.scores(row.words),
            previous_prediction,
        )
    expected = [(*key, *scores) for key, scores in scores_by_key.items()]
    assert_rows(run(published_models.rescore_and_upsert), expected)


def test_sender_scores_upsert(run, data):
    model, expected = data.models[-1], []
    rows_with_sender = [row for row in data.messages() if row.sender is not None]
    for sender, rows in group_by_key(rows_with_sender, lambda row: row.sender).items():
        latest = max(
            rows,
            key=lambda r: (r.msg_ts, r.msg_offset, r.msg_partition, r.topic.encode()),
        )
        positives = np.sum(margins(model, rows) > 0)
        last_p_positive, _ = model.scores(latest.words)
        expected.append(
            (sender, len(rows), positives, latest.msg_offset, last_p_positive)
        )
    assert_rows(run(published_models.sender_scores_upsert), expected)


def test_prediction_rate_by_round(run, data):
    rounds = group_by_key(
        data.records("input_messages"),
        lambda r: (r.topic, r.msg_ts // (30 * MICROS_PER_SECOND)),
    )
    expected = []
    for key, rows in rounds.items():
        logits = margins(
            data.models[-1], [row for row in rows if row.words is not None]
        )
        mean_probability = sigmoid(logits).mean() if len(logits) else None
        expected.append(
            (
                *key,
                len(rows),
                len(rows) - len(logits),
                np.sum(logits > 0),
                mean_probability,
            )
        )
    assert_rows(run(published_models.prediction_rate_by_round), expected)


def test_model_confusion_counts(run, data):
    expected = []
    for model in data.models:
        lines = data.labelled_lines(model.topic)
        logits = margins(model, lines)
        labels = get_labels(lines)
        confusion = Counter(zip(logits > 0, labels))
        loss = mean_log_loss(logits, labels) if lines else None
        expected.append(
            (
                model.version,
                confusion[1, 1],
                confusion[1, 0],
                confusion[0, 0],
                confusion[0, 1],
                loss,
            )
        )
    assert_rows(run(published_models.model_confusion_counts), expected)


def test_model_ranking_quality(run, data):
    result = run(published_models.model_ranking_quality)
    rows = collect_in_key_order(
        [(model.version,) for model in data.models], result, "model_version"
    )
    for model, row in zip(data.models, rows):
        lines = data.labelled_lines(model.topic)
        logits = margins(model, lines)
        labels = get_labels(lines)
        pairwise_signs = np.sign(logits[labels == 1][:, None] - logits[labels == 0])
        assert (row.positives, row.negatives) == pairwise_signs.shape
        expected_auc = (
            pytest.approx((pairwise_signs.mean() + 1) / 2, abs=0.0015)
            if pairwise_signs.size
            else None
        )
        assert row.auc == expected_auc


def test_model_version_disagreement(run, data):
    version_logits = [
        (model.version, margins(model, data.messages())) for model in data.models
    ]
    expected = [
        (
            version,
            previous_version,
            len(new_logits),
            np.sum((new_logits > 0) > (old_logits > 0)),
            np.sum((new_logits > 0) < (old_logits > 0)),
            np.abs(sigmoid(new_logits) - sigmoid(old_logits)).mean(),
        )
        for (previous_version, old_logits), (version, new_logits) in zip(
            version_logits, version_logits[1:]
        )
    ]
    assert_rows(run(published_models.model_version_disagreement), expected)


def test_probability_quantiles(run, data):
    probabilities = {
        (model.version, topic): sigmoid(margins(model, rows))
        for topic, rows in group_by_key(data.messages(), lambda row: row.topic).items()
        for model in data.models
    }
    keys = [(*key, pct) for key in probabilities for pct in (5, 25, 50, 75, 95)]
    result = run(published_models.probability_quantiles)
    for row in collect_in_key_order(keys, result, "model_version", "topic", "pct"):
        assert row.records == len(probabilities[row[:2]])
        assert_quantile(row.p_positive, probabilities[row[:2]], row.pct, slack=1)


def test_explain_model_buckets(run, data):
    counts = Counter(token for row in data.messages() for token in tokenize(row.words))
    tokens_by_frequency = sorted(
        counts, key=lambda token: (-counts[token], token.encode())
    )
    buckets = group_by_key(tokens_by_frequency, lambda token: murmur3(token) % 1000)
    expected = []
    for model in data.models:
        ranked_coefs = sorted(
            model.coefs.items(), key=lambda pair: (-abs(pair[1]), pair[0])
        )
        for rank_no, (bucket_no, coef) in enumerate(ranked_coefs[:20], 1):
            tokens = buckets.get(bucket_no, [])
            occurrences = sum(counts[token] for token in tokens)
            expected.append(
                (model.version, rank_no, bucket_no, coef, occurrences, tokens[:3])
            )
    assert_rows(run(published_models.explain_model_buckets), expected)
