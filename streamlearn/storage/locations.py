"""Shared storage paths and the commit protocol used to publish output.

Output is written to a hidden staging path and renamed on completion, so readers never see partial
results. This requires atomic rename, as Spark's streaming checkpoints do. Nothing is overwritten
or deleted; staged output from a failed attempt stays hidden.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Spark's file readers skip names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def hadoop_path(self):
        return get_java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.hadoop_path.getParent().toString() or ".")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        # Fetch all paths as one string to avoid several Py4J round trips per entry.
        paths = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def numbers(self, key: str) -> list[int]:
        """Return the partition values of entries named `key=<number>`, in ascending order."""
        entries = (name.partition("=") for name in self.names())
        return sorted(int(value) for name, _, value in entries if name == key)

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, write_fn: Callable[[Location], object]) -> None:
        """Call `write_fn` on a staging path, then rename it to this path. No-op if this path exists."""
        if not self.exists():
            staging_location = self.hidden_sibling("draft")
            write_fn(staging_location)
            staging_location.rename_to(self)

    def hidden_sibling(self, prefix: str) -> Location:
        """Return a unique path in the same folder that is hidden from readers."""
        return self.parent / f"_{prefix}-{uuid4().hex}"

    def rename_to(self, target: Location) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def get_java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM. PySpark has no file system API of its own."""
    return getattr(spark._jvm, name)


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load one or more paths like `reader.load(paths)`, but without a Py4J call per path."""
    java_paths = (
        get_java_class(spark, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(paths))
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that all executors share, as the cluster names it in `spark.checkpoint.dir`.

    Only a single-machine session without the setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="streamlearn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_run_folder(spark: SparkSession, name: str) -> Location:
    """Return a unique location on shared storage for all output of one job run."""
    return get_shared_folder(spark) / f"{name}-{uuid4().hex[:12]}"
