import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from streamlearn.llm import context_counts, context_mixing, unigrams
from streamlearn.llm.arrays import KeyIndex, lengths_to_offsets
from streamlearn.llm.bundles import bundle_rows, deserialize_bundle
from streamlearn.llm.context_mixing import ContextMixer
from streamlearn.llm.jobs import language_model_scores
from streamlearn.llm.texts import Texts
from streamlearn.llm.unigrams import UnigramModel
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_test_data_folder,
    read_test_rows,
    lowered,
    generate_text,
    split_words,
)


def reference_scores(docs, train_texts):
    def tokenize(text):
        return [*split_words(lowered(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


@pytest.fixture(scope="module")
def mixer(spark):
    return ContextMixer.fit(
        create_df(spark, [(n, generate_text(n, 300)) for n in range(200)] + [(0, None)])
    )


def scores(spark, model, texts, partitions=3):
    df = create_df(spark, enumerate(texts), partitions=partitions).selectExpr(
        "*", "'old' AS score"
    )
    return sorted(model.score(df).drop("text").collect())


def test_held_out_bits_per_byte_is_close_to_entropy(spark, mixer):
    noise = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz .,;:!", k=3000)
    )
    unseen = generate_text("unseen", 600)
    lowercase_row, uppercase_row, noise_row = scores(
        spark, mixer, [unseen, unseen.upper(), noise]
    )
    # Each word has two syllables drawn from 60 and takes five bytes, including the space.
    entropy = 2 * math.log2(60) / 5
    assert entropy - 0.05 < lowercase_row.bits_per_byte < 1.1 * entropy
    assert uppercase_row.score == lowercase_row.score
    assert noise_row.bits_per_byte > 5
    assert lowercase_row.score == pytest.approx(
        -lowercase_row.bits_per_byte * 3000 * math.log10(2)
    )


def test_next_byte_probabilities_sum_to_one(mixer):
    prefix = generate_text("unseen", 130).encode()
    texts = Texts.of(pa.array([prefix + b"?"] * 256))
    histories, offsets = context_counts.build_histories(texts)
    histories.base[offsets + len(prefix) + 7] = np.arange(256)
    shards = {row.order: row for row in mixer.counts.table.collect()}

    def lookup_odds(order, ngrams):
        shard = shards[order]
        return context_counts._log_odds(
            np.array(shard.grams), lengths_to_offsets(shard.counts), ngrams
        )

    model = context_mixing._ContextMixingModel(mixer.predictors, histories, lookup_odds)
    prefix_bits = model.code_lengths(offsets[:1], np.array([len(prefix)]))
    total_bits = model.code_lengths(offsets, texts.lengths)
    assert np.exp2(prefix_bits - total_bits).sum() == pytest.approx(1)


def test_context_counts_do_not_collide(spark):
    # Synthetic random digits produce many contexts, none of which occur in the alphabetic text.
    digits = "".join(random.Random(0).choices("0123456789", k=300_000))
    models = [
        ContextMixer.fit(create_df(spark, [(0, text)])) for text in (digits[:1], digits)
    ]
    small_result, large_result = (
        scores(spark, model, [generate_text(0, 200)]) for model in models
    )
    assert small_result == large_result


def test_scores_are_unchanged_when_ngrams_exceed_broadcast_limit(
    spark, mixer, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 100) for n in range(190, 210))]
    expected = scores(spark, mixer, texts)
    monkeypatch.setattr(context_counts, "FREQUENT_GRAMS", 500)
    monkeypatch.setattr(context_counts, "_SHARD_BYTES", 10_000)
    monkeypatch.setattr(context_mixing, "BUNDLE_BYTES", 1500)
    model = ContextMixer.fit(
        create_df(spark, [(n, generate_text(n, 300)) for n in range(200)] + [(0, None)])
    )
    broadcast = model.counts.frequent._broadcast.value
    assert 0 < sum(len(ngrams) for ngrams, _ in broadcast.values()) <= 500
    assert_rows(model.score(create_df(spark, enumerate(texts))).drop("text"), expected)


def test_ngram_counts_are_exact_for_each_order(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "_SHARD_BYTES", 1000)
    texts = [None, "", "\u00e9t\u00e9 \0", generate_text(0, 300), generate_text(1, 300)]
    orders = [0, 2, 7]
    expected = Counter()
    for padded in (bytes(7) + (text or "").encode() + b"\xff" for text in texts):
        for n, order in product(range(7, len(padded)), orders):
            ngram = (padded[n : n + 1] + padded[n - order : n]).ljust(8, b"\0")
            expected[order, int.from_bytes(ngram, "little", signed=True)] += 1
    counts = context_counts.ContextCounts.of(create_df(spark, enumerate(texts)), orders)
    actual = counts.table.selectExpr(
        "order", "inline(arrays_zip(grams, counts))"
    ).collect()
    assert sorted(actual) == sorted((*key, count) for key, count in expected.items())


def test_rare_ngram_lookups_are_compact_and_deduplicated_per_bundle(
    spark, mixer, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    # Synthetic random letters: nearly all of their higher-order n-grams are unseen in training.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    df = create_df(spark, enumerate([noise] * 6), partitions=1).selectExpr(
        "0L AS bundle", "text"
    )
    odds_table = mixer.counts.rare_odds(df).toArrow()
    assert len(odds_table) == len(mixer.predictors)
    assert odds_table.nbytes < 8 * len(noise)


def test_ngram_odds_are_fetched_once_per_order():
    histories = context_counts.concat_histories(
        Texts.of(pa.array([generate_text(0, 500)]))
    )
    lookups = {}

    def record_lookup(order, ngrams):
        lookups[order] = ngrams.tolist()
        return ngrams

    context_mixing._ContextMixingModel(
        context_mixing.PREDICTORS, histories, record_lookup
    )
    assert lookups == {
        predictor.order: np.unique(
            context_counts.extract_ngrams(histories, predictor.order)
        ).tolist()
        for predictor in context_mixing.PREDICTORS
    }


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_key_index_returns_position_of_each_key(count):
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(-(2**63), 2**63, count) << rng.integers(0, 64, count))
    indices = rng.permutation(len(keys)).repeat(2)
    assert KeyIndex(keys).of(keys[indices]).tolist() == indices.tolist()


def test_bundles_compress_rows_losslessly(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs = [(None, None), (0, ""), *((n, generate_text(n, 400)) for n in range(50))]
    df = create_df(spark, docs, partitions=1).selectExpr("struct(*) AS row")
    payloads = bundle_rows(df, "text", 40_000).toArrow()["content"]
    actual = [
        tuple(row.values())
        for payload in payloads
        for row in deserialize_bundle(payload).to_pylist()
    ]
    assert Counter(actual) == Counter(docs)
    assert len(payloads) == 3
    assert payloads.nbytes < 0.6 * sum(len(text or "") for _, text in docs)


def test_model_adapts_within_document(spark, mixer):
    short_row, long_row = scores(spark, mixer, ["abakada " * 30, "abakada " * 3000])
    assert long_row.bits_per_byte < 0.8 * short_row.bits_per_byte


def test_score_is_independent_of_row_order_and_partitioning(spark, mixer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 7 * n) for n in range(80)),
        generate_text(0, 60_000),
    ]
    baseline = [row.score for row in scores(spark, mixer, texts)]
    rescored = [row.score for row in scores(spark, mixer, texts[::-1], partitions=1)][
        ::-1
    ]
    assert baseline == pytest.approx(rescored, rel=1e-12)
    assert baseline[0] == baseline[1]
    assert all(-math.inf < score < 0 for score in baseline)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = scores(
        spark, ContextMixer.fit(create_df(spark, [])), [generate_text(0, 200)]
    )
    assert row.bits_per_byte == 8


@pytest.mark.parametrize(
    "training", [[], [*EDGE_CASE_TEXTS, "one ONE two", generate_text(0, 3000)]]
)
def test_word_counts_are_exact_beyond_broadcast_limit(spark, monkeypatch, training):
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", 1200)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (3, "one"),
        (None, "unknown"),
    ]
    model = UnigramModel.fit(create_df(spark, enumerate(training)))
    result_df = model.score(
        create_df(spark, docs).selectExpr("*", "1 AS n_tokens", "2 AS token")
    )
    assert_rows(result_df.drop("token"), reference_scores(docs, training))


def test_language_model_scores(spark):
    docs = read_test_rows("documents", "doc_id", "text")
    train_docs = {n: text for n, text in docs if zlib.crc32(str(n).encode()) % 5 != 1}
    expected = list(reference_scores(docs, train_docs.values()))
    result_df = language_model_scores(spark, get_test_data_folder())
    assert_rows(
        result_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    rows = result_df.collect()
    num_tokens = sum(row[1] for row in expected if row[0] in train_docs)
    assert all(row.held_out != (row.doc_id in train_docs) for row in rows)
    assert {row.train_tokens for row in rows} == {num_tokens}
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5
