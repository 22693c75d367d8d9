"""Models as plain Python values. Their size depends on their settings, never on the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default number of hash buckets, and therefore coefficients, in a text model.
BUCKETS = 1000

# A row keyed by column name, and an online model's state as a few rows, such as one per centroid.
Record = dict[str, Any]
State = list[Record]


@dataclass(frozen=True)
class BucketModel:
    """A linear model on bucket counts: a text's margin is `intercept + sum(coef * count)`."""

    intercept: float
    coefs: list[float]
    version: int | None = None
    topic: str | None = None


def to_arrow_table(records: Sequence[Record], schema: StructType) -> pa.Table:
    """Convert records to an Arrow table with the given schema. Missing fields become null."""
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, records: Sequence[Record], schema: str
) -> DataFrame:
    """Create a small local DataFrame that needs no tasks and has a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(records, struct_type), struct_type)
