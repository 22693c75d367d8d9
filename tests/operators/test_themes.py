import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA

from streamlearn.operators import theme_kernels
from streamlearn.operators.themes import ThemeSettings, fit_themes


def made_up_text(words):
    return " ".join(
        f"w{n}" for n in random.Random(words).choices(range(5 + words), k=words)
    )


def get_topic_distributions(model, df):
    return np.array(
        [row.topicDistribution.toArray() for row in model.transform(df).collect()]
    )


@pytest.mark.parametrize(
    "words",
    [["", " ", *map(made_up_text, [1, 7, 8, 9, 9, 16, 17, 40, 2000])], ["a b", " "]],
)
def test_topics_and_distributions_match_spark_lda(spark, tmp_path, words):
    texts_df = spark.createDataFrame(pa.table({"words": words}))
    model = fit_themes(texts_df, ThemeSettings(themes=3, updates=5, buckets=64, seed=4))
    term_counts_df = (
        PipelineModel(model.stages[:-1]).transform(texts_df).select("features")
    )
    reference_model = LDA(
        k=3,
        maxIter=5,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        seed=4,
    ).fit(term_counts_df.repartition(spark.sparkContext.defaultParallelism))
    topics_matrix = model.stages[-1].topicsMatrix().toArray()
    assert topics_matrix == pytest.approx(
        reference_model.topicsMatrix().toArray(), rel=1e-9
    )
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert get_topic_distributions(loaded_model, texts_df) == pytest.approx(
        get_topic_distributions(reference_model, term_counts_df), rel=1e-9
    )


def test_inference_is_vectorized_across_texts_in_a_block(monkeypatch):
    calls = []
    original_exp_digamma = theme_kernels.exp_digamma
    monkeypatch.setattr(
        theme_kernels,
        "exp_digamma",
        lambda x: calls.append(1) or original_exp_digamma(x),
    )
    topic_term_weights = np.random.default_rng(0).random((3, 20))

    def run_inference(copies):
        calls.clear()
        indices = pa.array([[1], [], list(range(20))] * copies)
        values = pa.array([[2.0], [], [3.0] * 20] * copies)
        mixtures = theme_kernels.infer_mixtures(
            indices, values, topic_term_weights, np.ones(3)
        )
        return np.array(mixtures.to_pylist()), len(calls)

    (small_result, small_call_count), (large_result, large_call_count) = run_inference(
        1
    ), run_inference(50)
    assert large_call_count == small_call_count
    assert large_result == pytest.approx(np.tile(small_result, (50, 1)))
    monkeypatch.setattr(theme_kernels, "_NUMBERS_AT_ONCE", 200)
    assert run_inference(50)[0] == pytest.approx(large_result)
