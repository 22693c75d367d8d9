"""Commands that publish to, inspect and ingest message topics."""

from argparse import Namespace

from pyspark.sql import SparkSession

from streamlearn.cli.options import (
    add_command,
    add_job_options,
    add_source_options,
    open_message_source,
    build_stream_job,
)
from streamlearn.operators.records import summarize_partitions
from streamlearn.plans.messages import publish_examples
from streamlearn.storage.locations import Location
from streamlearn.storage.tables import AppendTable
from streamlearn.streaming.job import run_until
from streamlearn.streaming.landing import land_messages


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a labelled table to a training topic as label;text records."""
    destination = open_message_source(spark, options.destination, options)
    quarantine = AppendTable(Location(spark, options.quarantine))
    publish_examples(
        spark.read.parquet(options.table), destination, options.topic, quarantine
    )


def inspect_topics(spark: SparkSession, options: Namespace) -> None:
    """Print a per-partition summary of the records in the training topics."""
    records_df = open_message_source(spark, options.source, options).read(
        options.topics or ()
    )
    summarize_partitions(records_df).orderBy("topic", "msg_partition").show(
        options.rows
    )


def land(spark: SparkSession, options: Namespace) -> None:
    """Decode a message stream to text and write it to a table partitioned by topic."""
    records_df = open_message_source(spark, options.source, options).stream(
        options.topics or ()
    )
    run_until(
        land_messages(records_df, build_stream_job(spark, options)),
        seconds=options.run_seconds,
    )


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, publish)
    parser.add_argument(
        "--table", required=True, help="a Parquet table of id, label and words"
    )
    add_source_options(parser, "--destination")
    parser.add_argument("--topic", required=True, help="the topic to append to")
    parser.add_argument(
        "--quarantine", required=True, help="table for rows that no line can carry"
    )

    parser = add_command(subparsers, inspect_topics)
    add_source_options(parser)
    parser.add_argument("--topics", nargs="+", help="the topics to read, if not all")
    parser.add_argument(
        "--rows", type=int, default=1000, help="the most partitions to print"
    )

    parser = add_command(subparsers, land)
    add_source_options(parser)
    parser.add_argument("--topics", nargs="+", help="the topics to read, if not all")
    add_job_options(parser, console=False)
