"""Command-line interface. Each command is a thin wrapper around the library."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import streamlearn
from streamlearn.cli import points, ready_made, texts, topics
from streamlearn.errors import TrainingDataError


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="streamlearn", description=streamlearn.__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="switch Spark's web pages on"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (texts, topics, points, ready_made):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings come from `spark-submit`."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(streamlearn.__name__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"streamlearn {options.command}")
        .config("spark.ui.enabled", options.web_ui)
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except TrainingDataError as error:
        sys.exit(f"streamlearn {options.command}: {error}")
    except KeyboardInterrupt:
        sys.exit(f"streamlearn {options.command}: interrupted")
