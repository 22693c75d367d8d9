"""Commands that fit and serve the text classifier."""

from argparse import ArgumentParser, Namespace
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from streamlearn.cli.options import (
    SOURCE_HELP,
    add_classifier_options,
    add_command,
    add_termination_options,
    add_job_options,
    add_source_options,
    build_classifier_settings,
    open_message_source,
    build_stream_job,
)
from streamlearn.models import BUCKETS
from streamlearn.operators.classifier import STRONG_PENALTY, WEAK_PENALTY
from streamlearn.operators.records import check_labelled_texts
from streamlearn.plans.classifiers import score_with_saved_model
from streamlearn.sources.sockets import socket_lines
from streamlearn.storage.locations import Location
from streamlearn.storage.registry import ModelRegistry
from streamlearn.storage.tables import AppendTable
from streamlearn.streaming.job import run_until, iter_ticks
from streamlearn.streaming.retraining import (
    BackgroundFits,
    Retrainer,
    Schedule,
    serve_by_round,
)
from streamlearn.streaming.serving import serve_lines, serve_registry, train_and_serve

_TRAINING_HELP = "a Parquet table with the columns label and words"


def serve(spark: SparkSession, options: Namespace) -> None:
    """Fit a classifier once, then score every message in a topic until stopped.

    The model is saved in the job folder and reused on restart.
    """
    validated_df = check_labelled_texts(
        spark.read.parquet(options.training), options.classes
    )
    records_df = _read_input_stream(spark, options)
    job = build_stream_job(spark, options)
    settings = build_classifier_settings(options)
    query = train_and_serve(validated_df, records_df, job, settings, options.classes)
    run_until(query, seconds=options.run_seconds)


def retrain_and_serve(spark: SparkSession, options: Namespace) -> None:
    """Score a topic continuously while retraining the classifier on topics in round-robin order."""
    job = build_stream_job(spark, options)
    training_source = options.training_source or options.source
    retrainer = _retrainer(spark, training_source, job.folder / "models", options)
    records_df = _read_input_stream(spark, options)
    run_seconds = options.run_seconds
    if options.rounds is not None:
        run_seconds = options.rounds * options.round_seconds
    with (
        BackgroundFits(retrainer) if options.fit_in_background else nullcontext()
    ) as fits:
        run_until(serve_by_round(records_df, retrainer, job, fits), seconds=run_seconds)


def retrain(spark: SparkSession, options: Namespace) -> None:
    """Refit the classifier round by round, and publish each model for serve-published.

    While it runs, it fits whichever round is current. With --once it works off every round in
    the topics' history that is not logged yet.
    """
    retrainer = _retrainer(
        spark, options.source, Location(spark, options.models), options
    )
    schedule = retrainer.schedule
    if options.once:
        retrainer.catch_up(schedule.current_round(), schedule.topics)
        return
    retrainer.run([schedule.current_round()])
    for _ in iter_ticks(schedule.round_seconds, options.run_seconds):
        retrainer.run([schedule.current_round()])


def serve_published(spark: SparkSession, options: Namespace) -> None:
    """Score a topic with published models, loading each new version without a restart."""
    records_df = _read_input_stream(spark, options)
    query = serve_registry(
        records_df, _open_registry(spark, options), build_stream_job(spark, options)
    )
    run_until(query, seconds=options.run_seconds)


def score_socket(spark: SparkSession, options: Namespace) -> None:
    """Score lines from a listening socket with the latest published model.

    Socket sources are not replayable, so this job cannot be resumed. Use a new folder for each run.
    """
    model = _open_registry(spark, options).newest()
    lines_df = socket_lines(spark, options.host, options.port)
    run_until(
        serve_lines(lines_df, model, build_stream_job(spark, options)),
        seconds=options.run_seconds,
    )


def fit_and_score(spark: SparkSession, options: Namespace) -> None:
    """Fit a classifier, save it and its definition, and score a table with the reloaded model."""
    folder = Location(spark, options.job)
    scored_df = score_with_saved_model(
        spark.read.parquet(options.training),
        spark.read.parquet(options.texts),
        model_folder=Location(spark, options.model_folder),
        definition_folder=Location(spark, options.definition_folder),
        quarantine=AppendTable(folder / "training_quarantine"),
        settings=replace(
            build_classifier_settings(options), text_column=options.text_column
        ),
    )
    AppendTable(folder / "output").append(scored_df)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, serve)
    parser.add_argument("--training", required=True, help=_TRAINING_HELP)
    parser.add_argument(
        "--classes", type=int, default=2, help="number of labels, counted from 0"
    )
    _add_input_options(parser, topic="hello")
    add_classifier_options(parser, STRONG_PENALTY)
    add_job_options(parser)

    parser = add_command(subparsers, retrain_and_serve)
    _add_input_options(parser, topic="input")
    parser.add_argument(
        "--training-source", help=f"if not that of --source: {SOURCE_HELP}"
    )
    parser.add_argument(
        "--fit-in-background",
        action="store_true",
        help="never wait for a fit: serve the model before it until it is ready",
    )
    _add_retraining_options(parser)
    add_job_options(parser).add_argument(
        "--rounds", type=int, help="stop after this many rounds"
    )

    parser = add_command(subparsers, retrain)
    add_source_options(parser)
    parser.add_argument(
        "--models", required=True, help="folder to publish the models in"
    )
    _add_retraining_options(parser)
    add_termination_options(parser)

    parser = add_command(subparsers, serve_published)
    _add_input_options(parser, topic="input")
    _add_registry_options(parser)
    add_job_options(parser)

    parser = add_command(subparsers, score_socket)
    parser.add_argument("--host", default="localhost", help="host to connect to")
    parser.add_argument("--port", type=int, required=True, help="port to connect to")
    _add_registry_options(parser)
    add_job_options(parser)

    parser = add_command(subparsers, fit_and_score)
    add_arg = parser.add_argument
    add_arg("--training", required=True, help=_TRAINING_HELP)
    add_arg("--texts", required=True, help="a Parquet table of the texts to score")
    add_arg(
        "--text-column", default="text", help="their column; it is saved with the model"
    )
    add_arg("--model-folder", required=True, help="where to save the fitted model")
    add_arg(
        "--definition-folder",
        required=True,
        help="where to save the unfitted definition",
    )
    add_arg(
        "--job", required=True, help="folder for the scored and the quarantined rows"
    )
    add_classifier_options(parser, WEAK_PENALTY)


def _add_input_options(parser: ArgumentParser, topic: str) -> None:
    add_source_options(parser)
    parser.add_argument("--topic", default=topic, help="the topic to score")
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="where scoring begins at the job's first start; training always reads all history",
    )


def _read_input_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    source = open_message_source(spark, options.source, options)
    if options.start == "latest":
        return source.stream_new([options.topic], Location(spark, options.job))
    return source.stream([options.topic])


def _add_retraining_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    defaults = Schedule()
    add_arg(
        "--training-topics",
        nargs="+",
        default=defaults.topics,
        help="topics of label;text lines",
    )
    add_arg(
        "--round-seconds",
        type=int,
        default=defaults.round_seconds,
        help="how long a model serves",
    )
    add_arg(
        "--recent-rounds",
        type=int,
        help="learn from so many rounds' lines, not the whole topic",
    )
    add_classifier_options(parser, STRONG_PENALTY)


def _retrainer(
    spark: SparkSession, source: str, folder: Location, options: Namespace
) -> Retrainer:
    message_source = open_message_source(spark, source, options)
    schedule = Schedule(
        options.training_topics, options.round_seconds, options.recent_rounds
    )
    return Retrainer(
        message_source, folder, schedule, build_classifier_settings(options)
    )


def _add_registry_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--models", required=True, help="folder of model_log and model_weights"
    )
    parser.add_argument(
        "--buckets", type=int, default=BUCKETS, help="the models' hash buckets"
    )


def _open_registry(spark: SparkSession, options: Namespace) -> ModelRegistry:
    return ModelRegistry(Location(spark, options.models), options.buckets)
