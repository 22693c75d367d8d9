"""Batch and streaming readers for Parquet tables stored as a single file or a folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from streamlearn.storage.locations import Location, get_java_class

# Maximum bytes per core in a micro-batch, so that a backlog is committed incrementally.
_TRIGGER_BYTES_PER_CORE = 512 << 20
# Minimum size of compressed text that justifies a separate task.
_TASK_BYTES = 512 << 10


def read_parquet(
    table: Location, schema: StructType | str, spread: bool = False
) -> DataFrame:
    """Read a table. Set `spread` when parsing or hashing follows; see `_repartition_if_needed`."""
    df = table.spark.read.schema(schema).parquet(table.path)
    return _repartition_if_needed(df, table) if spread else df


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits the bytes read per micro-batch."""
    num_cores = spark.sparkContext.defaultParallelism
    return spark.readStream.option(
        "maxBytesPerTrigger", num_cores * _TRIGGER_BYTES_PER_CORE
    )


def stream_parquet(
    table: Location, schema: StructType | str, spread: bool = False
) -> DataFrame:
    """Read a table's existing and future files as a stream."""
    reader = create_rate_limited_reader(table.spark).schema(schema)
    # The file source only accepts folders and globs, so pass a single file as a glob pattern.
    path = re.sub(r"([^/]+)$", r"{\1}", table.path) if table.is_file() else table.path
    df = reader.parquet(path)
    return _repartition_if_needed(df, table) if spread else df


def _repartition_if_needed(rows: DataFrame, table: Location) -> DataFrame:
    """Repartition a single-file table that has too few row groups to use the available cores.

    Spark cannot split a row group. Other tables are already read in parallel and need no shuffle.
    """
    if not table.is_file():
        return rows
    file_size = table.file_system.getFileStatus(table.hadoop_path).getLen()
    num_partitions = min(
        table.spark.sparkContext.defaultParallelism, file_size // _TASK_BYTES
    )
    if num_partitions < 2 or num_partitions < 2 * _count_row_groups(table):
        return rows
    # Partition by key to avoid the sort Spark adds to make round-robin partitioning deterministic.
    return (
        rows.select("*", "_metadata.row_index")
        .repartition(num_partitions, "row_index")
        .drop("row_index")
    )


def _count_row_groups(file: Location) -> int:
    reader_class = get_java_class(
        file.spark, "org.apache.parquet.hadoop.ParquetFileReader"
    )
    reader = reader_class.open(file.file_system.getConf(), file.hadoop_path)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()
