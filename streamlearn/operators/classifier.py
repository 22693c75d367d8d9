"""Text classifier: tokenization, hashed term frequencies and regularized logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.errors import RoundTripError
from streamlearn.execution import cached, coalesce_for_iteration, run_concurrently
from streamlearn.functions.algebra import nested_lit, sigmoid, sparse_dot
from streamlearn.models import BUCKETS, BucketModel
from streamlearn.operators.estimators import require_training_rows
from streamlearn.operators.features import build_feature_stages, get_text_column
from streamlearn.operators.quarantine import filter_valid_rows, rejected
from streamlearn.operators.scoring import from_coefficient_table
from streamlearn.storage.tables import AppendTable


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the text classifier.

    `penalty` is the L2 regularization strength, applied to coefficients scaled by their
    bucket's standard deviation.
    """

    buckets: int = BUCKETS
    max_iterations: int = 15
    penalty: float = 0.01
    text_column: str = "words"

    @classmethod
    def of(cls, pipeline: Pipeline) -> ClassifierSettings:
        """Extract the settings from an unfitted pipeline."""
        *_, hashing_tf, estimator = pipeline.getStages()
        params = (
            hashing_tf.getNumFeatures(),
            estimator.getMaxIter(),
            estimator.getRegParam(),
        )
        return cls(*params, get_text_column([hashing_tf]))

    def regression(self) -> LogisticRegression:
        """Build only the logistic regression stage, for data that already has `features`."""
        return LogisticRegression(maxIter=self.max_iterations, regParam=self.penalty)

    def definition(self) -> Pipeline:
        """Build the unfitted pipeline, which reads the text column and `label`."""
        return Pipeline(
            stages=[
                *build_feature_stages(self.buckets, self.text_column),
                self.regression(),
            ]
        )


# Presets: STRONG_PENALTY for streaming inference, WEAK_PENALTY for batch scoring.
STRONG_PENALTY = ClassifierSettings()
WEAK_PENALTY = ClassifierSettings(max_iterations=10, penalty=0.001)


def create_examples_df(
    spark: SparkSession, rows: Sequence[tuple[int, float, str]]
) -> DataFrame:
    """Create a training DataFrame from `(id, label, words)` tuples."""
    typed_rows = [
        (id_, None if label is None else float(label), words)
        for id_, label, words in rows
    ]
    return spark.createDataFrame(typed_rows, "id bigint, label double, words string")


def create_texts_df(spark: SparkSession, rows: Sequence[tuple[int, str]]) -> DataFrame:
    """Create a DataFrame for scoring from `(id, text)` tuples."""
    return spark.createDataFrame(rows, "id bigint, text string")


def fit_classifier(
    examples_df: DataFrame, pipeline: Pipeline, classes: int = 2
) -> PipelineModel:
    """Fit the pipeline on valid rows. Raise `TrainingDataError` if any class is missing.

    Features are computed once and cached, because hashing costs more than all iterations
    combined and `Pipeline.fit` would run it twice.
    """
    *stages, estimator = pipeline.getStages()
    with cached(
        PipelineModel(stages).transform(examples_df).select("label", "features")
    ) as train_df:
        row_count = require_training_rows(train_df, classes)
        return PipelineModel(
            [*stages, estimator.copy().fit(coalesce_for_iteration(train_df, row_count))]
        )


def train_classifier(
    validated_df: DataFrame,
    pipeline: Pipeline,
    quarantine: AppendTable,
    classes: int = 2,
) -> PipelineModel:
    """Fit the pipeline on valid rows while concurrently quarantining rejected rows."""
    model, _ = run_concurrently(
        validated_df.sparkSession,
        lambda: fit_classifier(filter_valid_rows(validated_df), pipeline, classes),
        lambda: quarantine.append(rejected(validated_df)),
    )
    return model


def classify(texts_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add per-class `probability` and `prediction` columns to a batch or streaming DataFrame.

    The text column name comes from the model. Both outputs are null if the text is null or
    `model` is None.
    """
    if model is None:
        return texts_df.selectExpr(
            "*",
            "CAST(NULL AS array<double>) AS probability",
            "double(NULL) AS prediction",
        )
    has_text = F.isnotnull(get_text_column(model.stages))
    return model.transform(texts_df).select(
        *texts_df.columns,
        F.when(has_text, vector_to_array(F.col("probability"))).alias("probability"),
        F.when(has_text, F.col("prediction")).alias("prediction"),
    )


def to_bucket_model(
    model: LogisticRegressionModel, version: int | None = None, topic: str | None = None
) -> BucketModel:
    """Convert a fitted binary logistic regression to a `BucketModel` for publishing."""
    coefs = model.coefficients.toArray().tolist()
    return BucketModel(model.intercept, coefs, version, topic)


def validate_export(
    model: PipelineModel, coefficients_df: DataFrame, texts_df: DataFrame
) -> None:
    """Raise `RoundTripError` unless the exported coefficients reproduce the model's probabilities."""
    exported_model = from_coefficient_table(
        coefficients_df, model.stages[-1].numFeatures
    )
    vector = F.unwrap_udt("features")
    coefs = nested_lit(exported_model.coefs, "array<double>")
    margin = (
        sparse_dot(vector["indices"], vector["values"], coefs)
        + exported_model.intercept
    )
    abs_error = F.abs(vector_to_array(F.col("probability"))[1] - sigmoid(margin))
    (max_error,) = (
        model.transform(texts_df)
        .select(abs_error.alias("gap"))
        .agg(F.max("gap"))
        .first()
    )
    if max_error is not None and not max_error < 1e-9:
        raise RoundTripError(
            f"the exported model's probabilities are off by up to {max_error}"
        )
