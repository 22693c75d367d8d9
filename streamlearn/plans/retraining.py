"""Jobs that retrain the text classifier from the labelled topics."""

from pyspark.sql import DataFrame, SparkSession

from streamlearn.execution import map_concurrently
from streamlearn.models import create_local_df
from streamlearn.operators.classifier import (
    STRONG_PENALTY,
    ClassifierSettings,
    to_bucket_model,
)
from streamlearn.operators.experiments import (
    FLIP_SCHEMA,
    fit_per_topic,
    count_prediction_flips,
)
from streamlearn.plans.inputs import read_message_texts, read_binary_labelled_lines
from streamlearn.plans.runs import create_job
from streamlearn.sources.tables import Tables
from streamlearn.storage.locations import create_run_folder
from streamlearn.storage.saved_models import load_definition, save_pipeline
from streamlearn.streaming.backtest import backtest
from streamlearn.streaming.retraining import Retrainer, Schedule, serve_by_round

TOPICS = Schedule().topics


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the `input` topic while retraining every 30 seconds, alternating between `topic-0`
    and `topic-1`. Each record is scored by the model of the round its timestamp falls in.

    The `retrain-and-serve` command does this on a live stream, with configurable topics and timing.
    """
    tables = Tables(spark, data_dir)
    job = create_job(spark, "retrain_and_serve")
    retrainer = Retrainer(tables.training_messages, job.folder / "models")
    serve_by_round(
        tables.input_messages.stream(["input"]), retrainer, job
    ).awaitTermination()
    return job.output.read().drop("topic")


def retrain_round_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain without serving: publish a model version for each round, and return the log.

    The `retrain --once` command does this for any source, resuming at the first unlogged round.
    """
    source = Tables(spark, data_dir).training_messages
    retrainer = Retrainer(source, create_run_folder(spark, "retrain_round_log"))
    retrainer.catch_up()
    return retrainer.log()


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each round's retrained classifier and a static baseline on lines unseen by both."""
    tables = Tables(spark, data_dir)
    retrainer = Retrainer(
        tables.training_messages, create_run_folder(spark, "backtest_retraining")
    )
    return backtest(read_binary_labelled_lines(tables, *TOPICS), retrainer)


def refit_saved_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the unfitted pipeline definition, then fit and save one model per topic."""
    folder = create_run_folder(spark, "refit_saved_definition")
    save_pipeline(STRONG_PENALTY.definition(), folder / "definition")
    pipeline = load_definition(folder / "definition")

    fits = fit_per_topic(
        read_binary_labelled_lines(Tables(spark, data_dir), *TOPICS), TOPICS, pipeline
    )
    successful_fits = [fit for fit in fits if fit.model is not None]
    map_concurrently(
        spark,
        lambda fit: save_pipeline(fit.model, folder / "models" / fit.topic),
        successful_fits,
    )

    settings = ClassifierSettings.of(pipeline)
    records = [
        {
            "topic": fit.topic,
            "num_buckets": settings.buckets,
            "max_iterations": settings.max_iterations,
            "penalty": settings.penalty,
            "train_rows": fit.training.rows,
            "log_loss": fit.training.log_loss,
        }
        for fit in fits
    ]
    schema = (
        "topic string, num_buckets int, max_iterations int, penalty double, "
        "train_rows bigint, log_loss double"
    )
    return create_local_df(spark, records, schema)


def retrain_on_recent_range(
    spark: SparkSession, data_dir: str, lookback_seconds: float | None = 120
) -> DataFrame:
    """Fit a cheaper model on only the last `lookback_seconds` of each topic (all of it if None),
    and evaluate it on the older lines."""
    examples = read_binary_labelled_lines(Tables(spark, data_dir), *TOPICS)
    records = [
        {
            "topic": fit.topic,
            "train_rows": fit.training.rows,
            "older_rows": fit.older.rows,
            "log_loss": fit.training.log_loss,
            "older_accuracy": fit.older.accuracy,
        }
        for fit in fit_per_topic(
            examples, TOPICS, STRONG_PENALTY.definition(), lookback_seconds
        )
    ]
    schema = "topic string, train_rows bigint, older_rows bigint, log_loss double, older_accuracy double"
    return create_local_df(spark, records, schema)


def prediction_flip_between_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction flips on the `input` topic between the two training topics' models."""
    tables = Tables(spark, data_dir)
    fits = fit_per_topic(
        read_binary_labelled_lines(tables, *TOPICS), TOPICS, STRONG_PENALTY.definition()
    )
    if any(fit.model is None for fit in fits):
        return create_local_df(spark, [], FLIP_SCHEMA)
    first_model, second_model = (to_bucket_model(fit.model.stages[-1]) for fit in fits)
    return count_prediction_flips(
        read_message_texts(tables, "input"), first_model, second_model
    )
