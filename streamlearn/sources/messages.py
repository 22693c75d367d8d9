"""Message sources that expose the same record schema whether backed by a broker or a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamReader

from streamlearn.models import Record, create_local_df
from streamlearn.schemas import RECORD_SCHEMA
from streamlearn.sources.parquet import read_parquet, stream_parquet
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import Location

OFFSET_SCHEMA = "topic string, msg_partition int, last_offset bigint"

# Maps the column names of Spark's Kafka connector to those of the record schema.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}
_CREATE_TIME_TIMESTAMP_TYPE = 0
_PARTITION_KEY = ["topic", "msg_partition"]
# Maximum records per core in a micro-batch, so that a backlog is committed incrementally.
_TRIGGER_RECORDS_PER_CORE = 1_000_000


class Messages(Protocol):
    """Interface for reading and writing topics. Reads cover all topics if none are specified."""

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the currently available records as a batch, starting from the earliest offset."""

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream records starting from the earliest offset."""

    def stream_new(self, topics: Sequence[str], job_folder: Location) -> DataFrame:
        """Stream records that arrive after the job first starts, including during downtime."""

    def publish(self, records_df: DataFrame, topic: str) -> None:
        """Append rows with `msg_key` and `msg_value` columns to a topic."""


@dataclass(frozen=True)
class TableMessages:
    """Message source backed by a Parquet table. See `read_parquet` for the `spread` option."""

    table: Location
    spread: bool = False

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        records_df = read_parquet(self.table, RECORD_SCHEMA, self.spread)
        return _filter_by_topics(records_df, topics)

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        records_df = stream_parquet(self.table, RECORD_SCHEMA, self.spread)
        return _filter_by_topics(records_df, topics)

    def stream_new(self, topics: Sequence[str], job_folder: Location) -> DataFrame:
        start_offsets = Ledger(job_folder / "start", OFFSET_SCHEMA)
        if "offsets" not in start_offsets:
            start_offsets.put("offsets", get_last_offsets(self.read(topics)))
        return filter_after_offsets(self.stream(topics), start_offsets.get("offsets"))

    def publish(self, records_df: DataFrame, topic: str) -> None:
        """Append records with offsets above all existing ones. Assumes a single writer per topic."""
        self.table.make_folder()
        (base_offset,) = (
            self.read([topic]).selectExpr("coalesce(max(msg_offset) + 1, 0)").first()
        )
        # The lower 33 bits of the ID hold the row index within the partition.
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        records_df.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("msg_partition"),
            (row_index + base_offset).alias("msg_offset"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("msg_ts"),
            F.lit(_CREATE_TIME_TIMESTAMP_TYPE).alias("ts_type"),
        ).write.parquet(self.table.path, mode="append")


@dataclass(frozen=True)
class KafkaMessageSource:
    """Message source backed by Kafka. Requires `spark-sql-kafka-0-10` on the classpath."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        # Ignore the stream's starting position options for batch reads.
        options = {
            k: v
            for k, v in self.options.items()
            if not k.lower().startswith("starting")
        }
        return replace(self, options=options)._load(self.spark.read, topics)

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        max_offsets = (
            self.spark.sparkContext.defaultParallelism * _TRIGGER_RECORDS_PER_CORE
        )
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets), topics
        )

    def stream_new(self, topics: Sequence[str], job_folder: Location) -> DataFrame:
        """Stream new records. The connector stores the initial offsets in the job's checkpoint."""
        return replace(
            self, options={**self.options, "startingOffsets": "latest"}
        ).stream(topics)

    def publish(self, records_df: DataFrame, topic: str) -> None:
        kafka_df = records_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        kafka_df.write.save(
            format=self.connector, mode="append", **self._options(topic=topic)
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        options = self._options(startingOffsets="earliest", **subscription)
        kafka_df = reader.load(format=self.connector, **options)
        return kafka_df.select(
            *(F.col(old).alias(new) for old, new in _KAFKA_COLUMNS.items())
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def get_last_offsets(
    records_df: DataFrame, previous_offsets: Sequence[Record] = ()
) -> list[Record]:
    """Return `last_offset` per topic partition, using `previous_offsets` for those with no records."""
    rows = (
        records_df.groupBy(_PARTITION_KEY)
        .agg(F.max("msg_offset").alias("last_offset"))
        .collect()
    )
    offsets = [*previous_offsets, *(row.asDict() for row in rows)]
    return list(
        {
            (offset["topic"], offset["msg_partition"]): offset for offset in offsets
        }.values()
    )


def filter_after_offsets(records_df: DataFrame, offsets: Sequence[Record]) -> DataFrame:
    """Return the records after `offsets`, which has one row per partition (see `get_last_offsets`)."""
    if not offsets:
        return records_df
    offsets_df = F.broadcast(
        create_local_df(records_df.sparkSession, offsets, OFFSET_SCHEMA)
    )
    is_new = "last_offset IS NULL OR msg_offset > last_offset"
    return (
        records_df.join(offsets_df, _PARTITION_KEY, "left")
        .filter(is_new)
        .select(records_df.columns)
    )


def _filter_by_topics(records_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return (
        records_df.filter(F.col("topic").isin(list(topics))) if topics else records_df
    )
