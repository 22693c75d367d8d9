"""Discover themes (topics) in texts with latent Dirichlet allocation (LDA) on bucket counts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.errors import TrainingDataError
from streamlearn.execution import cached
from streamlearn.models import BUCKETS
from streamlearn.operators import theme_kernels
from streamlearn.operators.features import build_feature_stages
from streamlearn.operators.passes import KernelAggregator
from streamlearn.storage.locations import get_java_class

# The learning rate for update n is (offset + n) ** -decay. The usual offset of 1024 would make
# it too low to learn much in a few updates.
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# Initial values are sampled from a gamma distribution with this shape and mean 1.
_INIT_GAMMA_SHAPE = 100.0
# The seed that a fitted `pyspark.ml` model uses to initialise inference for every document.
_SERVING_SEED = 1421925485

cloudpickle.register_pickle_by_value(theme_kernels)


@dataclass(frozen=True)
class ThemeSettings:
    """LDA settings: `themes` is the number of topics and `updates` the number of iterations."""

    themes: int = 8
    updates: int = 20
    buckets: int = BUCKETS
    seed: int = 0


class ThemeModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """LDA model that adds `topicDistribution` from `features`. Rows without tokens get zeros."""

    masses = Param(
        Params._dummy(), "masses", "by theme and bucket, the tokens plus the prior"
    )

    def topicsMatrix(self) -> DenseMatrix:
        """Return the variational parameters with one row per bucket and one column per theme."""
        theme_params = np.array(self.getOrDefault(self.masses))
        return DenseMatrix(*theme_params.T.shape, theme_params.ravel())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        affinities = _compute_affinities(np.array(self.getOrDefault(self.masses)))
        (initial_gamma,) = _draw_initial_values(
            dataset.sparkSession, [_SERVING_SEED], len(affinities)
        )

        def infer(indices: pa.Array, values: pa.Array) -> pa.Array:
            return theme_kernels.infer_mixtures(
                indices, values, affinities, initial_gamma
            )

        counts = F.unwrap_udt("features")
        mixture = F.arrow_udf(infer, "array<double>")(
            counts["indices"], counts["values"]
        )
        return dataset.withColumn("topicDistribution", array_to_vector(mixture))


def fit_themes(texts: DataFrame, settings: ThemeSettings) -> PipelineModel:
    """Fit an LDA pipeline on non-null `words` using online variational Bayes.

    Each update is a full pass over the texts, regardless of their number, weighted by a new
    bootstrap sample. The model has one parameter per theme and bucket. The update steps and random
    draws, and therefore the results, match `pyspark.ml.clustering.LDA`, which runs inference on
    only one document at a time.
    """
    stages = build_feature_stages(settings.buckets)
    counts_df = PipelineModel(stages).transform(texts).select("features")
    # Inference costs far more than I/O, so use all cores even for a few small files.
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        counts_df.rdd.getNumPartitions(),
    )
    counts_df = counts_df.repartition(num_partitions).select(
        *(F.unwrap_udt("features")[name].alias(name) for name in ("indices", "values")),
        F.monotonically_increasing_id().alias("text_no"),
        F.spark_partition_id().alias("task"),
    )
    with cached(counts_df):
        if not counts_df.count():
            raise TrainingDataError("there are no texts to learn themes from")
        model = ThemeModel()
        model.set(
            model.masses,
            _fit_variational_params(counts_df, num_partitions, settings).tolist(),
        )
        return PipelineModel([*stages, model])


def with_themes(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each text's theme distribution (`mixture`, summing to 1) and dominant `theme_no`.

    Texts without tokens get a uniform distribution and a null `theme_no`.
    """
    inferred_df = model.transform(texts)
    mixtures_df = inferred_df.withColumn(
        "_shares", vector_to_array(F.col("topicDistribution"))
    )
    has_tokens = "array_max(_shares) > 0"
    return mixtures_df.selectExpr(
        *(f"`{name}`" for name in texts.columns),
        f"IF({has_tokens}, _shares, array_repeat(1 / size(_shares), size(_shares))) AS mixture",
        f"IF({has_tokens}, int(array_position(_shares, array_max(_shares))) - 1, NULL) AS theme_no",
    )


def _fit_variational_params(
    counts_df: DataFrame, num_partitions: int, settings: ThemeSettings
) -> np.ndarray:
    spark = counts_df.sparkSession
    num_themes = settings.themes
    update_no = 0
    rng = get_java_class(spark, "java.util.Random")(settings.seed)
    theme_params = _draw_initial_values(
        spark, [rng.nextLong()], num_themes * settings.buckets
    )
    theme_params = theme_params.reshape(num_themes, settings.buckets)
    for _ in range(settings.updates):
        sampled_df = counts_df.sample(True, 1.0, rng.nextLong())
        if sampled_df.isEmpty():
            continue
        update_no, seed = update_no + 1, rng.nextLong()
        initial_gammas = _draw_initial_values(
            spark, range(seed, seed + num_partitions), num_themes
        )
        kernel = partial(
            theme_kernels.theme_counts,
            affinities=_compute_affinities(theme_params),
            starts=initial_gammas,
        )
        expected_counts = KernelAggregator(sampled_df).total(kernel, theme_params.shape)
        if expected_counts.any():
            learning_rate = (_LEARNING_OFFSET + update_no) ** -_LEARNING_DECAY
            theme_params = (1 - learning_rate) * theme_params + learning_rate * (
                expected_counts + 1 / num_themes
            )
    return theme_params


def _compute_affinities(theme_params: np.ndarray) -> np.ndarray:
    totals = theme_params.sum(axis=1, keepdims=True)
    return theme_kernels.exp_digamma(theme_params) / theme_kernels.exp_digamma(totals)


def _draw_initial_values(
    spark: SparkSession, seeds: Iterable[int], num_samples: int
) -> np.ndarray:
    """Draw one row of gamma samples per 64-bit seed, using the same generator as `pyspark.ml`."""
    generator = get_java_class(
        spark, "org.apache.commons.math3.random.MersenneTwister"
    )()
    # Seed through a wrapper, as the generator would treat a small Python int as a 32-bit seed.
    seeder = get_java_class(
        spark, "org.apache.commons.math3.random.RandomDataGenerator"
    )(generator)
    basis = get_java_class(spark, "breeze.stats.distributions.RandBasis")(generator)
    gamma_class = get_java_class(spark, "breeze.stats.distributions.Gamma")
    distribution = gamma_class(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis)
    samples = []
    for seed in seeds:
        seeder.reSeed(seed)
        samples.append(distribution.sample(num_samples).mkString(" ").split())
    return np.array(samples, float)
