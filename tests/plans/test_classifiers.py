"""Training stops after a few iterations, so models must match the exact optimum within a tolerance."""

from types import SimpleNamespace

import numpy as np
import pytest

from streamlearn.plans import classifiers
from tests.brute_force import (
    fit_softmax,
    fit_text_model,
    count_matrix,
    get_labels,
    mean_log_loss,
    sigmoid,
)
from tests.compare import assert_rows, collect_in_key_order


def assert_scores_match_model(model, texts, scored, tolerance):
    probabilities = np.array([row.probability for row in scored])
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert [row.prediction for row in scored] == list(probabilities[:, 1] > 0.5)
    assert (
        np.abs(probabilities[:, 1] - sigmoid(model(count_matrix(texts)))).mean()
        < tolerance
    )


def align_scores_with_messages(result, messages):
    return collect_in_key_order(
        [row.key[1:] for row in messages], result, "msg_partition", "msg_offset"
    )


def test_train_once_score_stream(run, data):
    messages = data.messages("hello")
    scored = align_scores_with_messages(
        run(classifiers.train_once_score_stream), messages
    )
    assert_scores_match_model(
        fit_text_model(data.examples), messages, scored, tolerance=0.03
    )


def test_multiclass_text_classifier(run, data):
    lines = data.labelled_lines("topic-2", classes=4)
    messages = data.messages("hello")
    reference_model = fit_softmax(
        count_matrix(lines), get_labels(lines), penalty=0.01, classes=4
    )
    scored = align_scores_with_messages(
        run(classifiers.multiclass_text_classifier), messages
    )
    probabilities = np.array([row.probability for row in scored])
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert [row.prediction for row in scored] == list(probabilities.argmax(axis=1))
    assert np.abs(probabilities - reference_model(count_matrix(messages))).mean() < 0.03


def test_fit_save_load_score(spark, data, capsys):
    result = classifiers.fit_save_load_score(spark, data.path)
    assert "only showing top 12 rows" in capsys.readouterr().out
    texts = [(row.id, row.text) for row in data.rows("unlabelled_texts")]
    assert_rows(result.select("id", "text"), texts)
    rows = result.withColumnRenamed("text", "words").collect()
    assert all(
        (r.probability, r.prediction) == (None, None) for r in rows if r.words is None
    )
    non_null_rows = [row for row in rows if row.words is not None]
    assert_scores_match_model(
        fit_text_model(data.examples, penalty=0.001),
        non_null_rows,
        non_null_rows,
        tolerance=0.12,
    )


def test_fit_classifier_coefficients(run, data):
    result = run(classifiers.fit_classifier_coefficients)
    rows = collect_in_key_order([(n,) for n in range(-1, 1000)], result, "bucket_no")
    intercept = rows[0].coef
    coefs = np.array([row.coef for row in rows[1:]])
    counts = count_matrix(data.examples)
    feature_std = counts.std(axis=0, ddof=1)
    loss = mean_log_loss(counts @ coefs + intercept, get_labels(data.examples))
    assert not coefs[feature_std == 0].any()
    objective = loss + 0.005 * np.sum((coefs * feature_std) ** 2)
    assert objective <= 1.02 * fit_text_model(data.examples).objective


def test_classify_long_documents(run, data):
    labels = {
        row.doc_id: row.quality for row in data.rows("labels") if row.quality in (0, 1)
    }
    documents = [
        SimpleNamespace(key=(row.doc_id,), words=row.text, label=labels.get(row.doc_id))
        for row in data.rows("documents")
        if row.text is not None
    ]
    result = run(classifiers.classify_long_documents)
    scored = collect_in_key_order(
        [document.key for document in documents], result, "doc_id"
    )
    assert [row.label for row in scored] == [document.label for document in documents]
    reference_model = fit_text_model(
        [document for document in documents if document.label is not None]
    )
    assert_scores_match_model(reference_model, documents, scored, tolerance=0.1)


def test_compare_classifier_settings(run, data):
    result = run(classifiers.compare_classifier_settings)
    keys = [(iterations, fold_no) for iterations in (15, 10) for fold_no in range(3)]
    for row in collect_in_key_order(keys, result, "max_iterations", "fold_no"):
        penalty, tolerance = {15: (0.01, 0.04), 10: (0.001, 0.08)}[row.max_iterations]
        training = [
            example for example in data.examples if example.id % 3 != row.fold_no
        ]
        test = [example for example in data.examples if example.id % 3 == row.fold_no]
        margins = fit_text_model(training, penalty)(count_matrix(test))
        assert (row.penalty, row.train_rows, row.test_rows) == (
            penalty,
            len(training),
            len(test),
        )
        assert (
            abs(row.accuracy - np.mean((margins > 0) == get_labels(test))) <= tolerance
        )


def test_redeploy_saved_model(run, data):
    result = run(classifiers.redeploy_saved_model)
    expected = [
        (n, row.id, row.text) for n in (1, 2) for row in data.rows("unlabelled_texts")
    ]
    assert_rows(result.select("release_no", "id", "text"), expected)
    rows = result.collect()
    assert all(row[3:] == (None, None) for row in rows if row.text is None)
    for release_no, topic in enumerate(["topic-0", "topic-1"], 1):
        scored = [
            row for row in rows if row.release_no == release_no and row.text is not None
        ]
        texts = [SimpleNamespace(words=row.text) for row in scored]
        assert_scores_match_model(
            fit_text_model(data.labelled_lines(topic)), texts, scored, 0.04
        )
