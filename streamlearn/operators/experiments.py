"""Train and compare multiple binary classifiers on the same dataset.

Features are hashed and cached once, and the models are fitted concurrently on the cached data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.errors import TrainingDataError
from streamlearn.execution import cached, coalesce_for_iteration, map_concurrently
from streamlearn.functions.algebra import log_loss, predicted_class
from streamlearn.models import BucketModel, Record, create_local_df
from streamlearn.operators.classifier import ClassifierSettings
from streamlearn.operators.estimators import require_training_rows
from streamlearn.operators.features import with_bucket_counts, with_feature_vector
from streamlearn.operators.scoring import margin_of

FOLD_SCHEMA = (
    "max_iterations int, fold_no int, penalty double, "
    "train_rows bigint, test_rows bigint, accuracy double"
)
FLIP_SCHEMA = "prediction_0 int, prediction_1 int, records bigint"


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on a dataset. `log_loss` and `accuracy` are None with no rows or no model."""

    rows: int
    log_loss: float | None = None
    accuracy: float | None = None


@dataclass(frozen=True)
class TopicFit:
    """A topic's model and its metrics on the training rows and on older, held-out rows.

    `model` is None unless the training rows contain both labels.
    """

    topic: str
    model: PipelineModel | None
    training: EvaluationMetrics
    older: EvaluationMetrics


def fit_if_both_labels(
    train_df: DataFrame, estimator: LogisticRegression
) -> LogisticRegressionModel | None:
    """Fit on the `label` and `features` columns, or return None if either label is missing."""
    try:
        require_training_rows(train_df, classes=2)
    except TrainingDataError:
        return None
    return estimator.copy().fit(train_df)


def evaluate_model(
    df: DataFrame, model: LogisticRegressionModel | None
) -> EvaluationMetrics:
    """Evaluate a model on the `label` and `features` columns in a single pass."""
    if model is None:
        return EvaluationMetrics(df.count())
    margin, label = F.col("margin"), F.col("label")
    log_odds = vector_to_array(F.col("rawPrediction"))[1]
    scored_df = model.transform(df).select(label, log_odds.alias("margin"))
    is_correct = (predicted_class(margin) == label).cast("double")
    metrics_df = scored_df.agg(
        F.count("*"), F.avg(log_loss(margin, label)), F.avg(is_correct)
    )
    return EvaluationMetrics(*metrics_df.first())


def is_recent(df: DataFrame, seconds: float | None) -> Column:
    """Return a predicate for `msg_ts` within `seconds` of its maximum in `df`; always true for None."""
    latest_micros = (
        None if seconds is None else df.agg(F.max(F.unix_micros("msg_ts"))).first()[0]
    )
    return (
        F.lit(True)
        if latest_micros is None
        else F.unix_micros("msg_ts") >= latest_micros - int(seconds * 1e6)
    )


def fit_per_topic(
    examples_df: DataFrame,
    topics: Sequence[str],
    pipeline: Pipeline,
    recent_seconds: float | None = None,
) -> list[TopicFit]:
    """Fit one model per topic, optionally using only the topic's last `recent_seconds` of data."""
    *stages, estimator = pipeline.getStages()
    featurizer = PipelineModel(stages)
    features_df = featurizer.transform(examples_df).select(
        "topic", "msg_ts", "label", "features"
    )

    def fit_topic(topic: str) -> TopicFit:
        topic_df = coalesce_for_iteration(
            features_df.filter(F.col("topic") == topic), row_count
        )
        in_window = is_recent(topic_df, recent_seconds)
        lr_model = fit_if_both_labels(topic_df.filter(in_window), estimator)
        older_metrics = (
            EvaluationMetrics(0)
            if recent_seconds is None
            else evaluate_model(topic_df.filter(~in_window), lr_model)
        )
        model = None if lr_model is None else PipelineModel([*stages, lr_model])
        return TopicFit(
            topic,
            model,
            evaluate_model(topic_df.filter(in_window), lr_model),
            older_metrics,
        )

    with cached(features_df):
        row_count = features_df.count()
        return map_concurrently(examples_df.sparkSession, fit_topic, topics)


def cross_validate(
    examples_df: DataFrame, candidates: Sequence[ClassifierSettings], num_folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation and return each candidate's accuracy per fold.

    Folds are assigned by `id` modulo `num_folds`, so duplicates of a text do not leak between
    the training and test sets.
    """
    if len({settings.buckets for settings in candidates}) != 1:
        raise ValueError(
            "the candidates share their features, so they need the same buckets"
        )
    fold_no = F.pmod("id", F.lit(num_folds)).alias("fold_no")
    features_df = with_feature_vector(
        examples_df.select(fold_no, "label", "words"), candidates[0].buckets
    )

    def run_trial(trial: tuple[ClassifierSettings, int]) -> Record:
        settings, fold = trial
        df = coalesce_for_iteration(features_df, row_count)
        is_test = F.col("fold_no") == fold
        model = fit_if_both_labels(df.filter(~is_test), settings.regression())
        test_metrics = evaluate_model(df.filter(is_test), model)
        return {
            "max_iterations": settings.max_iterations,
            "fold_no": fold,
            "penalty": settings.penalty,
            "train_rows": row_count - test_metrics.rows,
            "test_rows": test_metrics.rows,
            "accuracy": test_metrics.accuracy,
        }

    with cached(features_df):
        row_count = features_df.count()
        results = map_concurrently(
            examples_df.sparkSession, run_trial, product(candidates, range(num_folds))
        )
    return create_local_df(examples_df.sparkSession, results, FOLD_SCHEMA)


def count_prediction_flips(
    texts_df: DataFrame, model_a: BucketModel, model_b: BucketModel
) -> DataFrame:
    """Count texts for each of the four combinations of the two models' predictions."""
    predictions_df = with_bucket_counts(texts_df, len(model_a.coefs)).select(
        (margin_of(model_a) > 0).cast("int").alias("prediction_0"),
        (margin_of(model_b) > 0).cast("int").alias("prediction_1"),
        F.lit(1).alias("records"),
    )
    zero_counts = [
        {"prediction_0": a, "prediction_1": b, "records": 0}
        for a, b in product((0, 1), repeat=2)
    ]
    return (
        predictions_df.unionByName(
            create_local_df(texts_df.sparkSession, zero_counts, FLIP_SCHEMA)
        )
        .groupBy("prediction_0", "prediction_1")
        .agg(F.sum("records").alias("records"))
    )
