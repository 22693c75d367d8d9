"""Temporary tables in storage shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from streamlearn.storage.locations import create_run_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager that stores an operator's intermediate tables in a folder deleted on exit.

    Materialized tables survive executor loss and truncate the lineage. Any result needed after the
    `with` block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = create_run_folder(spark, name)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads the written files."""
        path = (self._folder / f"step-{next(self._numbers)}").path
        with _freeing_shuffles(self._spark):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
