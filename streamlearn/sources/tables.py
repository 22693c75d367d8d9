"""Named input tables for the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamlearn.schemas import FOLDER_LINE_SCHEMA, LINE_SCHEMA
from streamlearn.sources.messages import TableMessages
from streamlearn.sources.parquet import read_parquet, stream_parquet
from streamlearn.storage.locations import Location
from streamlearn.storage.registry import ModelRegistry

# Read schemas cover only the columns that jobs use. Tables may have additional columns.
SCHEMAS = {
    "labelled_texts": "id bigint, label int, words string",
    "unlabelled_texts": "id bigint, text string",
    "vector_lines": LINE_SCHEMA,
    "point_lines": LINE_SCHEMA,
    "regression_lines": FOLDER_LINE_SCHEMA,
    "binary_lines": FOLDER_LINE_SCHEMA,
    "start_centres": "set_name string, cluster_no int, centre array<double>, weight double",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


@dataclass(frozen=True)
class Tables:
    """Input tables stored under `folder` as `<name>.parquet`, each a file or a folder of files.

    See `read_parquet` for the `spread` option.
    """

    spark: SparkSession
    folder: str
    spread: bool = True

    def read(self, name: str) -> DataFrame:
        return read_parquet(self._location(name), SCHEMAS[name], self.spread)

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self._location(name), SCHEMAS[name], self.spread)

    @property
    def input_messages(self) -> TableMessages:
        """The message source for texts to score."""
        return TableMessages(self._location("input_messages"), self.spread)

    @property
    def training_messages(self) -> TableMessages:
        """The message source for training lines in `label;text` format."""
        return TableMessages(self._location("training_messages"), self.spread)

    @property
    def registry(self) -> ModelRegistry:
        """The registry of published classifiers."""
        return ModelRegistry(Location(self.spark, self.folder))

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"
