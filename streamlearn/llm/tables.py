"""Readers for corpus tables, each stored as `<name>.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamlearn.sources.parquet import read_parquet
from streamlearn.storage.locations import Location


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, using the types from its Parquet schema."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    schema = spark.read.parquet(location.path).schema
    return read_parquet(
        location, StructType([schema[column] for column in columns]), spread=True
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", "doc_id", "toxic")
