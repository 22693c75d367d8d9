"""Commands for online learning from folders of vector and point files, and for generating them."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.cli.options import add_command, add_job_options, build_stream_job
from streamlearn.errors import TrainingDataError
from streamlearn.models import State, create_local_df
from streamlearn.operators.descent import SGDSettings
from streamlearn.operators.kmeans import (
    DecayConfig,
    OnlineKMeans,
    init_random_clusters,
    load_clusters,
)
from streamlearn.operators.linear_models import (
    OnlineLinearRegression,
    OnlineLogisticRegression,
)
from streamlearn.operators.numeric_lines import check_points, check_vectors
from streamlearn.operators.point_files import append_to_folders, generate_points
from streamlearn.operators.quarantine import filter_valid_rows, rejected
from streamlearn.plans.clustering import INITIAL_WEIGHT
from streamlearn.plans.inputs import (
    BATCH_SECONDS,
    CLUSTER_DIMENSION,
    REGRESSION_DIMENSION,
)
from streamlearn.schemas import LINE_KEY, LINE_SCHEMA, TEST, TRAINING
from streamlearn.sources.folders import ATOMIC_RENAME_POLICY, FileCompletionPolicy
from streamlearn.storage.locations import Location
from streamlearn.streaming.job import print_preview
from streamlearn.streaming.online import OnlineModel
from streamlearn.streaming.summaries import file_accounts
from streamlearn.streaming.watching import WatchedFolders

Validator = Callable[[DataFrame, int], DataFrame]


def cluster(spark: SparkSession, options: Namespace) -> None:
    """Train streaming k-means on a training folder and assign a test folder's points to clusters.

    The centres are checkpointed after every batch and restored on restart.
    """
    if options.half_life is None:
        decay_config = DecayConfig(options.decay, options.unit)
    else:
        decay_config = DecayConfig.half_life(options.half_life, options.unit)
    learner = OnlineKMeans(_init_clusters(spark, options), decay_config)
    model = OnlineModel(learner, build_stream_job(spark, options))
    _build_watched_folders(spark, options, check_vectors).teach(
        model, ["cluster_no", "squared_distance"]
    )


def linear(spark: SparkSession, options: Namespace) -> None:
    """Train a streaming linear regression on a training folder and score a test folder.

    The weights are checkpointed after every batch and restored on restart.
    """
    learner = OnlineLinearRegression(options.dimension, _build_sgd_settings(options))
    model = OnlineModel(learner, build_stream_job(spark, options))
    _build_watched_folders(spark, options, check_points).teach(model, ["prediction"])


def logistic(spark: SparkSession, options: Namespace) -> None:
    """Train a streaming logistic regression on a training folder and score a test folder.

    The weights are checkpointed after every batch and restored on restart.
    """
    learner = OnlineLogisticRegression(options.dimension, _build_sgd_settings(options))
    model = OnlineModel(learner, build_stream_job(spark, options))
    validator = partial(check_points, classes=2)
    _build_watched_folders(spark, options, validator, validator).teach(
        model, ["p_positive", "prediction"]
    )


def count_files(spark: SparkSession, options: Namespace) -> None:
    """Count the files, lines and valid lines arriving in the clustering folders per batch."""
    job = build_stream_job(spark, options)
    file_stats = file_accounts()
    _build_watched_folders(spark, options, check_vectors).count_files(job)
    if file_stats.table(job).version() >= 0:
        print_preview(file_stats.read(job).orderBy(F.desc("batch_id"), "folder"))


def scatter_points(spark: SparkSession, options: Namespace) -> None:
    """Generate random points near labelled corners and append them to both clustering folders."""
    if options.corners:
        lines_df = spark.read.parquet(options.corners)
    else:
        corner_rows = [
            {"line_no": n, "line": line} for n, line in enumerate(options.corner, 1)
        ]
        lines_df = create_local_df(spark, corner_rows, LINE_SCHEMA)
    validated_df = check_points(lines_df, options.dimension)
    if options.corner and (invalid_row := rejected(validated_df).first()):
        raise TrainingDataError(
            f"the corner {invalid_row.line} cannot be used: {invalid_row.reason}"
        )
    corners_df = filter_valid_rows(validated_df)
    points_df = generate_points(
        corners_df,
        LINE_KEY,
        options.dimension,
        options.copies,
        options.side,
        options.seed,
    )
    append_to_folders(points_df, _folders(spark, options))


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, cluster)
    _add_watch_options(parser, CLUSTER_DIMENSION)
    add_arg = parser.add_argument
    add_decay_arg = parser.add_mutually_exclusive_group().add_argument
    add_decay_arg(
        "--decay", type=float, default=0, help="share of old weight kept per --unit"
    )
    add_decay_arg(
        "--half-life", type=float, help="after how many of --unit half of it is gone"
    )
    add_arg(
        "--unit",
        choices=["batches", "points"],
        default="batches",
        help="unit of forgetting",
    )
    add_arg("--clusters", type=int, default=4, help="number of random starting centres")
    add_arg(
        "--start-weight",
        type=float,
        default=INITIAL_WEIGHT,
        help="weight of each of them",
    )
    add_arg("--seed", type=int, default=0, help="seed that they are drawn from")
    add_arg(
        "--centres",
        nargs=2,
        metavar=("TABLE", "SET"),
        help="start from stored centres instead",
    )
    add_job_options(parser)

    for handler in (linear, logistic):
        parser = add_command(subparsers, handler)
        _add_watch_options(parser, REGRESSION_DIMENSION)
        add_arg = parser.add_argument
        defaults = SGDSettings()
        add_arg(
            "--steps", type=int, default=defaults.steps, help="gradient steps per batch"
        )
        add_arg(
            "--step-size",
            type=float,
            default=defaults.step_size,
            help="size of the first of them",
        )
        add_arg(
            "--penalty",
            type=float,
            default=defaults.penalty,
            help="weight of the L2 penalty",
        )
        add_arg(
            "--sample-share",
            type=float,
            default=defaults.sample_share,
            help="of a batch, per step",
        )
        add_arg(
            "--seed",
            type=int,
            default=defaults.seed,
            help="seed that the samples are drawn from",
        )
        add_job_options(parser)

    parser = add_command(subparsers, count_files)
    _add_watch_options(parser, CLUSTER_DIMENSION)
    add_job_options(parser, console=False)

    parser = add_command(subparsers, scatter_points)
    add_arg = parser.add_argument
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--corner", action="append", help="a labelled point, such as '(0, [1,2,3])'"
    )
    group.add_argument(
        "--corners", help="a Parquet table of file_id, line_no and such a line"
    )
    _add_folder_options(parser, CLUSTER_DIMENSION)
    add_arg("--copies", type=int, default=3, help="points per corner and folder")
    add_arg(
        "--side",
        type=float,
        default=6,
        help="side of the cube that starts at each corner",
    )
    add_arg("--seed", type=int, default=0, help="seed that the points are drawn from")


def _build_watched_folders(
    spark: SparkSession,
    options: Namespace,
    training: Validator,
    test: Validator = check_points,
) -> WatchedFolders:
    validators = {TRAINING: training, TEST: test}
    in_place_policy = FileCompletionPolicy(
        True, options.quiet_seconds, options.patience_seconds
    )
    return WatchedFolders(
        _folders(spark, options),
        {
            name: partial(validator, dimension=options.dimension)
            for name, validator in validators.items()
        },
        options.batch_seconds,
        ATOMIC_RENAME_POLICY if options.renamed_in else in_place_policy,
        options.run_seconds,
    )


def _init_clusters(spark: SparkSession, options: Namespace) -> State:
    if options.centres:
        path, set_name = options.centres
        return load_clusters(
            spark.read.parquet(path).filter(F.col("set_name") == set_name)
        )
    return init_random_clusters(
        options.clusters, options.dimension, options.start_weight, options.seed
    )


def _build_sgd_settings(options: Namespace) -> SGDSettings:
    return SGDSettings(
        options.steps,
        options.step_size,
        options.penalty,
        options.sample_share,
        options.seed,
    )


def _add_folder_options(parser: ArgumentParser, dimension: int) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--training-folder",
        required=True,
        help="folder of the text files to learn from",
    )
    add_arg(
        "--test-folder", required=True, help="folder of the labelled points to predict"
    )
    add_arg("--dimension", type=int, default=dimension, help="number of coordinates")


def _add_watch_options(parser: ArgumentParser, dimension: int) -> None:
    _add_folder_options(parser, dimension)
    add_arg = parser.add_argument
    defaults = FileCompletionPolicy()
    add_arg(
        "--batch-seconds", type=int, default=BATCH_SECONDS, help="length of a batch"
    )
    add_arg(
        "--quiet-seconds",
        type=float,
        default=defaults.quiet_seconds,
        help="wait after any change",
    )
    add_arg(
        "--patience-seconds",
        type=float,
        default=defaults.patience_seconds,
        help="wait for a file that lacks its last line break",
    )
    add_arg(
        "--renamed-in",
        action="store_true",
        help="files are moved in complete: wait for nothing",
    )


def _folders(spark: SparkSession, options: Namespace) -> dict[str, Location]:
    paths = {TRAINING: options.training_folder, TEST: options.test_folder}
    return {name: Location(spark, path) for name, path in paths.items()}
