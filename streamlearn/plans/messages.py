"""Jobs that read records from and publish records to message topics."""

from pyspark.sql import DataFrame, SparkSession

from streamlearn.execution import run_concurrently
from streamlearn.functions.text import decode_utf8
from streamlearn.operators.quarantine import filter_valid_rows, rejected
from streamlearn.operators.records import (
    encode_labelled_lines,
    check_labelled_lines,
    check_labelled_texts,
    decode_records,
    summarize_partitions,
)
from streamlearn.plans.runs import create_job
from streamlearn.schemas import RECORD_KEY
from streamlearn.sources.messages import Messages, TableMessages
from streamlearn.sources.tables import Tables
from streamlearn.storage.locations import create_run_folder
from streamlearn.storage.tables import AppendTable
from streamlearn.streaming.landing import land_messages, read_landed_messages


def land_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every input record to text and write it to a table partitioned by topic.

    The `land` command does this for any source and resumes after a restart.
    """
    job = create_job(spark, "land_message_stream")
    records = Tables(spark, data_dir, spread=False).input_messages.stream()
    land_messages(records, job).awaitTermination()
    return read_landed_messages(job)


def training_topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data available for retraining in each partition of the training topics.

    The `inspect-topics` command does this for any source.
    """
    return summarize_partitions(
        Tables(spark, data_dir, spread=False).training_messages.read()
    )


def parse_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the `label;text` records of the training topics into `label` and `words` columns."""
    records = Tables(spark, data_dir, spread=False).training_messages.read()
    return filter_valid_rows(check_labelled_lines(records)).select(
        *RECORD_KEY, "label", "words"
    )


def reject_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable training records with their rejection reason and raw bytes."""
    records = Tables(spark, data_dir, spread=False).training_messages.read()
    quarantine = AppendTable(
        create_run_folder(spark, "reject_labelled_lines") / "quarantine"
    )
    quarantine.append(rejected(check_labelled_lines(records)).drop("label", "words"))
    return quarantine.read().select(
        *RECORD_KEY, "reason", decode_utf8("msg_value").alias("raw_text")
    )


def publish_labelled_lines(
    spark: SparkSession,
    data_dir: str,
    destination: Messages | None = None,
    topic: str = "topic-0",
) -> DataFrame:
    """Publish the labelled texts to a training topic, keyed by id, and return the topic's contents.

    Rows that cannot be encoded as a line are quarantined. The default destination is a new table.
    """
    folder = create_run_folder(spark, "publish_labelled_lines")
    destination = destination or TableMessages(folder / "records")
    examples = Tables(spark, data_dir, spread=False).read("labelled_texts")
    publish_examples(examples, destination, topic, AppendTable(folder / "quarantine"))
    published_df = decode_records(destination.read([topic]))
    return published_df.selectExpr("try_cast(sender AS bigint) AS id", "words AS line")


def publish_examples(
    examples: DataFrame, destination: Messages, topic: str, quarantine: AppendTable
) -> None:
    """Publish valid (`id`, `label`, `words`) rows to a topic and quarantine the invalid ones."""
    validated_df = check_labelled_texts(examples)
    run_concurrently(
        examples.sparkSession,
        lambda: quarantine.append(rejected(validated_df)),
        lambda: destination.publish(
            encode_labelled_lines(filter_valid_rows(validated_df), key="id"), topic
        ),
    )
