"""Ingestion of a message stream into a landing table as decoded text."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streamlearn.operators.records import decode_records
from streamlearn.streaming.job import StreamJob

LANDED_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, sender string, words string, "
    "msg_ts timestamp"
)


def land_messages(records: DataFrame, job: StreamJob) -> StreamingQuery:
    """Decode all records and write them to the job's `messages` table, partitioned by topic.

    Spark's built-in file sink is sufficient, since there is one output and no per-batch logic.
    """
    writer = job.writer(decode_records(records))
    return writer.start(
        (job.folder / "messages").path, format="parquet", partitionBy="topic"
    )


def read_landed_messages(job: StreamJob) -> DataFrame:
    """Read the records committed by `land_messages`."""
    messages = job.folder.spark.read.schema(LANDED_SCHEMA).parquet(
        (job.folder / "messages").path
    )
    # Partition values cannot be empty, so an empty topic is read back as null.
    return messages.selectExpr("coalesce(topic, '') AS topic", "* EXCEPT (topic)")
