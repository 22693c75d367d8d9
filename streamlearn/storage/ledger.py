"""Tables of small entries, such as model state, coefficients and log rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from streamlearn.models import Record, to_arrow_table
from streamlearn.storage.locations import Location

_SUFFIX = ".parquet"


class Ledger:
    """A Parquet table of named entries, each stored as a small immutable file.

    Entries are only as large as a model, so the driver reads and writes them with PyArrow, which
    takes a tenth of the time of a Spark job. Spark can read the folder like any other table.
    """

    def __init__(self, folder: Location, schema: str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def __contains__(self, name: str) -> bool:
        return self._file(name).exists()

    def put(self, name: str, records: Sequence[Record]) -> None:
        """Write an entry atomically. No-op if an entry with this name already exists."""
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table(records, self.schema), buffer)
        self._file(name).publish(
            lambda staging_file: staging_file.write_bytes(
                buffer.getvalue().to_pybytes()
            )
        )

    def get(self, name: str) -> list[Record]:
        buffer = pa.BufferReader(self._file(name).read_bytes())
        return pq.ParquetFile(buffer).read(use_threads=False).to_pylist()

    def set_aside(self, name: str) -> None:
        """Archive an entry as a hidden file for inspection, so that its name can be reused."""
        file = self._file(name)
        file.rename_to(file.hidden_sibling("abandoned"))

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the given entries (all by default) as a DataFrame."""
        if names is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = list(map(self.path_of, names))
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def path_of(self, name: str) -> str:
        return self._file(name).path

    def _file(self, name: str) -> Location:
        return self.folder / f"{name}{_SUFFIX}"
