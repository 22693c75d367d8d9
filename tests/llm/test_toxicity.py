"""The insults and the names of groups here are nonsense words, made up for the tests."""

import random
import zlib
from contextlib import nullcontext, suppress
from pathlib import Path

import numpy as np
import pytest

from streamlearn.llm import scratch, toxicity
from streamlearn.llm.factorization import FactorizationMachine, SparseRows
from streamlearn.llm.jobs import toxicity_scores
from streamlearn.llm.toxicity import ToxicityModel, ToxicitySettings, labelled_texts
from streamlearn.operators import lookup
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_test_data_folder,
    read_test_rows,
    generate_text,
    write_corpus,
)

EXAMPLES_SCHEMA = "doc_id long, text string, toxic int"


def generate_interaction_examples(count):
    """Yield examples labelled by their (insult, group) pair, so no single word is predictive."""
    rng = random.Random(count)
    for n in range(count):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = (
            ["zorp", "quux"][insult],
            generate_text(f"{count} {n}", 6),
            ["wugs", "yips"][group],
        )
        yield n, " ".join(words), int(insult == group)


def generate_keyword_examples(count):
    labels = [int(n % 5 == 0) for n in range(count)]
    return [
        (n, generate_text(n, 40) + " Zorp, QUUX!" * toxic, toxic)
        for n, toxic in enumerate(labels)
    ]


@pytest.fixture
def shuffle_bytes(spark):
    """Return a function that sums the sizes of the test's shuffle files still on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    folders = [Path(folder) for folder in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {file for folder in folders for file in folder.glob("*/shuffle_*.data")}

    preexisting_files = list_shuffle_files()

    def get_shuffle_bytes():
        total = 0
        for file in list_shuffle_files() - preexisting_files:
            with suppress(FileNotFoundError):
                total += file.stat().st_size
        return total

    return get_shuffle_bytes


@pytest.fixture
def many_labels(monkeypatch, settings):
    """Disable broadcast joins to simulate a large labels table."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    rows = SparseRows(np.array([0, 2, 3, 1, 2]), rng.random(5), np.array([3, 0, 2]))
    weights = rng.normal(size=(5, 3))
    labels = np.array([1, 0, 0])

    def log_loss(perturbed_weights):
        probabilities = FactorizationMachine(perturbed_weights).probabilities(rows)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    deltas = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (log_loss(weights + delta) - log_loss(weights - delta)) / 2e-6
        for delta in deltas
    ]
    _, gradient = FactorizationMachine(weights)._gradient(rows, labels)
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_non_additive_word_interactions(spark):
    examples_df = create_df(spark, generate_interaction_examples(1200), EXAMPLES_SCHEMA)
    model = ToxicityModel.fit(examples_df, ToxicitySettings(shard_rows=400))
    scored = model.score(
        create_df(spark, generate_interaction_examples(300), EXAMPLES_SCHEMA)
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in scored]) > 0.97


def test_learns_rare_word_interactions(spark):
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(530)]

    def build_text(*words):
        return " ".join([*rng.sample(common_words, 20), *words])

    def generate_rare_pairs(count):
        for n in range(count):
            insult, group = n % 2, n // 2 % 2
            yield n, build_text(["zorp", "quux"][insult], ["wugs", "yips"][group]), int(
                insult == group
            )

    # Each of the four rare words appears in 1% of the texts. Half of those texts are toxic,
    # which matches the overall base rate.
    background_rows = [
        (n, build_text(["nice", "grok"][n % 2]), n % 2) for n in range(7840)
    ]
    model = ToxicityModel.fit(
        create_df(spark, [*background_rows, *generate_rare_pairs(160)], EXAMPLES_SCHEMA)
    )
    scored = model.score(
        create_df(spark, generate_rare_pairs(200), EXAMPLES_SCHEMA)
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in scored]) > 0.97


def test_training_and_scoring_handle_edge_cases(spark):
    edge_case_rows = [(None, text, 0) for text in EDGE_CASE_TEXTS] + [
        (1, "zorp", None),
        (2, "quux", 7),
    ]
    model = ToxicityModel.fit(
        create_df(
            spark, 2 * generate_keyword_examples(200) + edge_case_rows, EXAMPLES_SCHEMA
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
        generate_text("new", 30) + " quux zorp",
    ]
    df = create_df(spark, enumerate(texts)).selectExpr(
        "*", "'old' AS score", "9 AS predicted"
    )
    rows = sorted(model.score(df).drop("text").collect())
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.predicted for row in rows] == [0] * (len(texts) - 1) + [1]
    non_toxic_rows = [(n, "old", 9) for n in range(len(texts) - 1)]
    assert_rows(model.drop_toxic(df).drop("text"), non_toxic_rows)


def test_predicts_non_toxic_without_labels(spark, tmp_path):
    result = toxicity_scores(spark, write_corpus(tmp_path, [(None, None), (1, "zorp")]))
    assert_rows(result, [(None, False, 0.1, 0), (1, False, 0.1, 0)])


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = [row[:2] for row in generate_keyword_examples(120)]
    results = []
    for flip in (0, 1):
        held_out_ids = {n for n, _ in docs if zlib.crc32(str(n).encode()) % 4 == 2}
        labels = [
            (n, toxic ^ (flip and n in held_out_ids))
            for n, _, toxic in generate_keyword_examples(120)
        ]
        scores_df = toxicity_scores(spark, write_corpus(tmp_path, docs, labels))
        results.append(sorted(scores_df.collect()))
    assert results[0] == results[1]
    assert {row.doc_id for row in results[0] if row.held_out} == held_out_ids


def test_held_out_accuracy(spark):
    labels = dict(read_test_rows("labels", "doc_id", "toxic", name="sf0.1"))
    rows = (
        toxicity_scores(spark, get_test_data_folder("sf0.1"))
        .filter("held_out")
        .collect()
    )
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) > 0.95
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) < 0.01


def test_training_shuffles_texts_instead_of_larger_feature_vectors(
    spark, monkeypatch, shuffle_bytes
):
    monkeypatch.setattr(scratch, "_freeing_shuffles", nullcontext)
    rng = random.Random(0)
    words = [f"{word}ology" for word in generate_text("stems", 500).split()]
    rows = [(n, " ".join(rng.choices(words, k=200)), n % 2) for n in range(600)]
    ToxicityModel.fit(
        create_df(spark, rows, EXAMPLES_SCHEMA),
        ToxicitySettings(factors=1, shared_buckets=512),
    )
    assert 0 < shuffle_bytes() < 1.5 * sum(len(text) for _, text, _ in rows)


def test_parameter_mixing_leaves_no_model_copies_in_shuffle_files(spark, shuffle_bytes):
    examples_df = create_df(spark, generate_keyword_examples(60), EXAMPLES_SCHEMA)
    model = ToxicityModel.fit(examples_df, ToxicitySettings(shard_rows=20))
    assert shuffle_bytes() < model.machine.weights.nbytes / 2


def test_model_is_invariant_to_input_layout_and_duplicates(spark, settings):
    rows = generate_keyword_examples(300) + [
        (None, text, 0) for text in EDGE_CASE_TEXTS
    ]
    model_settings = ToxicitySettings(shard_rows=200, shared_buckets=512)
    first_model = ToxicityModel.fit(
        create_df(spark, rows, EXAMPLES_SCHEMA, partitions=1), model_settings
    )
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    second_model = ToxicityModel.fit(
        create_df(spark, 2 * rows[::-1], EXAMPLES_SCHEMA), model_settings
    )
    assert second_model.machine.weights == pytest.approx(
        first_model.machine.weights, abs=1e-12
    )


def test_unlabelled_texts_are_not_shuffled(spark, many_labels, shuffle_bytes):
    docs = [(n, generate_text(n, 400)) for n in range(500)]
    labels_df = create_df(spark, [(n, 1) for n in range(10)], "doc_id long, toxic int")
    examples_df = labelled_texts(create_df(spark, docs), labels_df)
    assert_rows(examples_df, [(text, 1) for _, text in docs[:10]])
    assert shuffle_bytes() < sum(len(text) for _, text in docs) / 10


@pytest.mark.parametrize("id_type", ["long", "int", "double"])
def test_bitmap_collisions_do_not_affect_label_join(
    spark, monkeypatch, many_labels, id_type
):
    monkeypatch.setattr(toxicity, "_BITMAP_ROWS", 2)
    docs = [(n, f"text {n}") for n in range(-300, 300)] + [(None, "no id"), (0, None)]
    label_rows = [(n, n % 2) for n in range(-300, 300, 3)] + [
        (None, 1),
        (0, 1),
        (1, None),
        (900, 1),
    ]
    labels_df = create_df(spark, label_rows, "doc_id long, toxic int")
    labels_df = labels_df.withColumn("doc_id", labels_df.doc_id.cast(id_type))
    expected = [(f"text {n}", n % 2 if n else 1) for n in range(-300, 300, 3)] + [
        (None, 1)
    ]
    assert_rows(labelled_texts(create_df(spark, docs), labels_df), expected)
