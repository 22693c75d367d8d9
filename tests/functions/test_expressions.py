"""The odd texts and bytes in here are made up for the tests."""

import itertools
import math

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, explode, lit, timestamp_micros

from streamlearn.functions.algebra import (
    nested_lit,
    log_loss,
    sigmoid,
    deterministic_uniform,
)
from streamlearn.functions.periods import period_index, search_sorted
from streamlearn.functions.text import tokens, decode_utf8
from tests.brute_force import decode, tokenize


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def enumerate_sequences(alphabet, max_length):
    return [
        seq
        for n in range(max_length + 1)
        for seq in itertools.product(alphabet, repeat=n)
    ]


def test_tokens_match_spark_ml_tokenizer(spark):
    texts = ["".join(seq) for seq in enumerate_sequences("aÉ \t\n\v\f\r\xa0 ", 3)]
    df = spark.createDataFrame([(text,) for text in texts], "x string")
    tokenized_df = Tokenizer(inputCol="x", outputCol="theirs").transform(df)
    for row in tokenized_df.withColumn("ours", tokens("x")).collect():
        assert row.ours == row.theirs == tokenize(row.x)


def test_null_text_has_null_tokens(spark):
    assert evaluate(spark, "string", [None], tokens("x")) == [None]


def test_each_invalid_byte_sequence_becomes_one_replacement_character(spark):
    values = [
        bytes(seq)
        for seq in enumerate_sequences(b"a\x80\x9f\xbf\xc0\xc3\xe0\xed\xf0\xf4", 4)
    ]
    assert evaluate(spark, "binary", values, decode_utf8("x")) == list(
        map(decode, values)
    )


def test_sigmoid_and_log_loss_are_finite_for_extreme_margins(spark):
    margins = [-1e300, -800.0, 0.0, 800.0, 1e300]
    x = col("x")
    assert evaluate(spark, "double", margins, sigmoid(x)) == [0, 0, 0.5, 1, 1]
    losses = evaluate(spark, "double", margins, log_loss(x, lit(1)))
    assert losses == pytest.approx([1e300, 800, math.log(2), 0, 0])


def test_nested_lit_preserves_full_precision(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 13 + 1e-14, math.inf, None]
    assert evaluate(spark, "int", [0], nested_lit(numbers, "array<double>")) == [
        numbers
    ]


def test_deterministic_uniform_depends_only_on_seed_and_key(spark):
    def collect_samples(seed, df):
        return dict(df.select("id", deterministic_uniform(seed, "id")).collect())

    df = spark.range(2000)
    samples = collect_samples(1, df)
    assert samples == collect_samples(1, df.repartition(7)) != collect_samples(2, df)
    assert sum(samples.values()) / len(samples) == pytest.approx(0.5, abs=0.03)


def test_period_index_rounds_down_before_and_after_epoch(spark):
    micros = explode(lit([-5_000_001, -1, 0, 4_999_999, 5_000_000]))
    df = spark.range(1).select(micros).select(timestamp_micros("col").alias("at"))
    assert [row[0] for row in df.select(period_index("at", 5)).collect()] == [
        -2,
        -1,
        0,
        0,
        1,
    ]


def test_search_sorted_counts_boundaries_at_or_below_value(spark):
    values = [-8, -7, 0, 2, 3, 99]
    assert evaluate(spark, "long", values, search_sorted("x", [-7, 2, 3])) == [
        0,
        1,
        1,
        2,
        3,
        3,
    ]
