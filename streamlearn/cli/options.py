"""Shared CLI options and helpers that build library objects from them."""

from argparse import ArgumentParser, HelpFormatter, Namespace
from collections.abc import Callable
from inspect import getdoc

from pyspark.sql import SparkSession

from streamlearn.operators.classifier import ClassifierSettings
from streamlearn.sources.messages import KafkaMessageSource, Messages, TableMessages
from streamlearn.storage.locations import Location
from streamlearn.streaming.job import StreamJob

KAFKA_SCHEME = "kafka://"
SOURCE_HELP = f"{KAFKA_SCHEME}HOST:PORT, or the path of a Parquet table of records"


class _HelpWithDefaults(HelpFormatter):
    def _get_help_string(self, action) -> str:
        has_default = action.default is not None and action.nargs != 0
        return f"{action.help} (default: %(default)s)" if has_default else action.help


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using the handler's name and docstring as its name and help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=getdoc(handler).splitlines()[0],
        description=getdoc(handler),
        formatter_class=_HelpWithDefaults,
    )
    parser.set_defaults(run=handler)
    return parser


def add_job_options(parser: ArgumentParser, console: bool = True):
    """Add the streaming job options and return the group of termination options."""
    add_arg = parser.add_argument
    add_arg(
        "--job",
        required=True,
        help="folder for output and progress; reuse it to resume",
    )
    add_arg(
        "--interval", type=float, default=1, help="seconds between looks for new input"
    )
    parser.set_defaults(console=False)
    if console:
        add_arg(
            "--console",
            action="store_true",
            help="also print each micro-batch's first rows",
        )
    return add_termination_options(parser)


def add_termination_options(parser: ArgumentParser):
    """Add the termination options and return their group. By default a job runs until stopped."""
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )
    group.add_argument("--run-seconds", type=float, help="stop cleanly after this time")
    return group


def build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    interval_seconds = None if options.once else options.interval
    return StreamJob(Location(spark, options.job), interval_seconds, options.console)


def add_source_options(parser: ArgumentParser, flag: str = "--source") -> None:
    parser.add_argument(flag, required=True, help=SOURCE_HELP)
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        metavar=("NAME", "VALUE"),
        help="an option for Spark's Kafka connector, such as maxOffsetsPerTrigger",
    )


def open_message_source(
    spark: SparkSession, address: str, options: Namespace
) -> Messages:
    if address.startswith(KAFKA_SCHEME):
        bootstrap_servers = address.removeprefix(KAFKA_SCHEME)
        return KafkaMessageSource(
            spark, bootstrap_servers, dict(options.kafka_option or [])
        )
    return TableMessages(Location(spark, address), spread=True)


def add_classifier_options(
    parser: ArgumentParser, defaults: ClassifierSettings
) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--buckets", type=int, default=defaults.buckets, help="number of hash buckets"
    )
    add_arg(
        "--max-iterations",
        type=int,
        default=defaults.max_iterations,
        help="limit for one fit",
    )
    add_arg(
        "--penalty",
        type=float,
        default=defaults.penalty,
        help="weight of the L2 penalty",
    )


def build_classifier_settings(options: Namespace) -> ClassifierSettings:
    return ClassifierSettings(options.buckets, options.max_iterations, options.penalty)
