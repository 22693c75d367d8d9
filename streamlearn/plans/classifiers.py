"""Jobs that train a text classifier in batch and use it for scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from streamlearn.errors import TrainingDataError
from streamlearn.execution import run_concurrently
from streamlearn.models import create_local_df
from streamlearn.operators.classifier import (
    STRONG_PENALTY,
    WEAK_PENALTY,
    ClassifierSettings,
    to_bucket_model,
    validate_export,
    classify,
    fit_classifier,
    train_classifier,
)
from streamlearn.operators.experiments import cross_validate
from streamlearn.operators.quarantine import filter_valid_rows
from streamlearn.operators.records import check_labelled_lines, check_labelled_texts
from streamlearn.operators.scoring import COEFFICIENT_SCHEMA, to_coefficient_table
from streamlearn.plans.runs import create_job, run_stream_to_table
from streamlearn.sources.tables import Tables
from streamlearn.storage.locations import Location, create_run_folder
from streamlearn.storage.saved_models import load_model, save_pipeline
from streamlearn.storage.tables import AppendTable
from streamlearn.streaming.job import print_preview
from streamlearn.streaming.serving import train_and_serve


def train_once_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the labelled texts, then score every message in the `hello` topic.

    The `serve` command runs this continuously on any source and resumes after a restart.
    """
    tables = Tables(spark, data_dir)
    checked_df = check_labelled_texts(tables.read("labelled_texts"), classes=2)
    return _train_then_serve("train_once_score_stream", tables, checked_df, classes=2)


def multiclass_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-class model on `topic-2` and predict class probabilities for `hello` messages."""
    tables = Tables(spark, data_dir)
    checked_df = check_labelled_lines(
        tables.training_messages.read(["topic-2"]), classes=4
    )
    return _train_then_serve(
        "multiclass_text_classifier", tables, checked_df, classes=4
    )


def fit_save_load_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier, then reload it to score the unlabelled texts."""
    tables = Tables(spark, data_dir)
    folder = create_run_folder(spark, "fit_save_load_score")
    return score_with_saved_model(
        tables.read("labelled_texts"),
        tables.read("unlabelled_texts"),
        model_folder=folder / "model",
        definition_folder=folder / "definition",
        quarantine=AppendTable(folder / "training_quarantine"),
    )


def score_with_saved_model(
    examples: DataFrame,
    texts: DataFrame,
    model_folder: Location,
    definition_folder: Location,
    quarantine: AppendTable,
    settings: ClassifierSettings = replace(WEAK_PENALTY, text_column="text"),
) -> DataFrame:
    """Run `fit_save_load_score` on any data, e.g. from `create_examples_df` and `create_texts_df`.

    `texts` must contain `settings.text_column`. Prints a preview of the scored rows.
    """
    checked_df = check_labelled_texts(examples, classes=2)
    fit_and_save_model(
        checked_df, settings, model_folder, definition_folder, quarantine
    )
    scored_df = classify(texts, load_model(model_folder))
    print_preview(scored_df)
    return scored_df


def fit_and_save_model(
    checked_df: DataFrame,
    settings: ClassifierSettings,
    model_folder: Location,
    definition_folder: Location,
    quarantine: AppendTable,
) -> None:
    """Fit on checked `label` and `words`, then overwrite the saved model and pipeline definition.

    Raises `TrainingDataError` if either class is missing, leaving the saved artifacts unchanged.
    """
    examples = checked_df.withColumn(settings.text_column, checked_df["words"])
    model = train_classifier(examples, settings.definition(), quarantine)
    run_concurrently(
        checked_df.sparkSession,
        lambda: save_pipeline(model, model_folder),
        lambda: save_pipeline(settings.definition(), definition_folder),
    )


def redeploy_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a classifier for each of two topics to the same path, scoring after each release.

    The consumer depends only on that path and scores its own `text` column unchanged.
    """
    tables = Tables(spark, data_dir)
    folder = create_run_folder(spark, "redeploy_saved_model")
    quarantine = AppendTable(folder / "training_quarantine")
    output_table = AppendTable(folder / "output")
    settings = replace(STRONG_PENALTY, text_column="text")
    for release_no, topic in enumerate(["topic-0", "topic-1"], 1):
        checked_df = check_labelled_lines(
            tables.training_messages.read([topic]), classes=2
        )
        fit_and_save_model(
            checked_df, settings, folder / "model", folder / "definition", quarantine
        )
        scored_df = classify(
            tables.read("unlabelled_texts"), load_model(folder / "model")
        )
        output_table.append(scored_df.selectExpr(f"{release_no} AS release_no", "*"))
    return output_table.read()


def fit_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier and export it as a coefficient table, with the intercept in bucket -1.

    The exported table is validated against the fitted model on every training row. If either
    class is missing, no model is fitted and the result is empty.
    """
    folder = create_run_folder(spark, "fit_classifier_coefficients")
    checked_df = check_labelled_texts(
        Tables(spark, data_dir).read("labelled_texts"), classes=2
    )
    quarantine = AppendTable(folder / "training_quarantine")
    try:
        model = train_classifier(checked_df, STRONG_PENALTY.definition(), quarantine)
    except TrainingDataError:
        return create_local_df(spark, [], COEFFICIENT_SCHEMA)
    table = AppendTable(folder / "coefficients")
    table.append(
        to_coefficient_table(spark, to_bucket_model(model.stages[-1])).coalesce(1)
    )
    validate_export(model, table.read(), filter_valid_rows(checked_df))
    return table.read()


def classify_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the full text of labelled documents, then score all documents."""
    tables = Tables(spark, data_dir)
    labels = (
        tables.read("labels")
        .filter("quality IN (0, 1)")
        .withColumnRenamed("quality", "label")
    )

    def drop_null_text(documents: DataFrame) -> DataFrame:
        return documents.filter("text IS NOT NULL")

    try:
        examples = drop_null_text(tables.read("documents")).join(labels, "doc_id")
        model = fit_classifier(
            examples, replace(STRONG_PENALTY, text_column="text").definition()
        )
    except TrainingDataError:
        model = None

    def score_documents(documents: DataFrame) -> DataFrame:
        # Score before joining so that only the scores are shuffled, not the document text.
        scored_df = (
            classify(documents, model).drop("words").join(labels, "doc_id", "left")
        )
        return scored_df.select("doc_id", "label", "probability", "prediction")

    return run_stream_to_table(
        "classify_long_documents",
        drop_null_text(tables.stream("documents")),
        score_documents,
    )


def compare_classifier_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on strong and weak regularisation to choose which to serve."""
    checked_df = check_labelled_texts(
        Tables(spark, data_dir).read("labelled_texts"), classes=2
    )
    return cross_validate(filter_valid_rows(checked_df), [STRONG_PENALTY, WEAK_PENALTY])


def _train_then_serve(
    job_name: str, tables: Tables, checked_df: DataFrame, classes: int
) -> DataFrame:
    job = create_job(tables.spark, job_name)
    messages = tables.input_messages.stream(["hello"])
    train_and_serve(checked_df, messages, job, classes=classes).awaitTermination()
    return job.output.read().drop("topic")
