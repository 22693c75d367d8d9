"""Parquet tables with idempotent writes, so retries after a crash do not duplicate rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from streamlearn.storage.locations import Location


class AppendTable:
    """An append-only table of numbered parts, each stored in a `part=<number>` directory.

    Writing a part is atomic and idempotent. Using the micro-batch ID as the part number therefore
    gives `foreachBatch` exactly-once output. The table directory is readable by any Parquet
    reader.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._schema: StructType | None = None

    def part(self, part_number: int) -> Location:
        return self.folder / f"part={part_number}"

    def parts(self) -> list[int]:
        return self.folder.numbers("part")

    def next_part(self) -> int:
        return max(self.parts(), default=-1) + 1

    def append(
        self,
        data: DataFrame | Iterable[DataFrame],
        part: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write one or more DataFrames as a single part, defaulting to the next part number."""

        def write_part(staging: Location) -> None:
            for df in [data] if isinstance(data, DataFrame) else data:
                df.write.parquet(
                    staging.path, mode="append", partitionBy=list(partition_by)
                )
                self._schema = df.schema

        self.part(self.next_part() if part is None else part).publish(write_part)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        reader = self.folder.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(self.folder.path).drop("part")


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the size of the change.

    `merge_fn` reduces rows that share a key to one row with the same columns, for example by
    summing counts; it must be commutative and associative. Each upsert is stored as a numbered
    change set, and reads merge the changes into the latest snapshot. Every `snapshot_every`
    upserts, the table is compacted into a new snapshot instead, so a read never merges more than
    that many rows per key, even for hot keys.
    """

    def __init__(
        self,
        folder: Location,
        merge_fn: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 32,
    ):
        self.folder = folder
        self._merge = merge_fn
        self._snapshot_every = snapshot_every

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if there has been none."""
        return max(
            self.folder.numbers("snapshot") + self.folder.numbers("change"), default=-1
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df`, which must have unique keys, unless the table has reached `version`."""
        current_version = self.version()
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return
        live_paths = self._live_paths()
        if 0 < len(live_paths) < self._snapshot_every:
            name = f"change={version}"
        else:
            name = f"snapshot={version}"
            if live_paths:
                df = self._merge(
                    df.unionByName(df.sparkSession.read.parquet(*live_paths))
                )
        (self.folder / name).publish(lambda staging: df.write.parquet(staging.path))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_paths = self._live_paths()
        if not live_paths:
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.path} yet"
            )
        df = self.folder.spark.read.parquet(*live_paths)
        return df if len(live_paths) == 1 else self._merge(df)

    def _live_paths(self) -> list[str]:
        snapshots = self.folder.numbers("snapshot")
        if not snapshots:
            return []
        changes = [
            f"change={n}" for n in self.folder.numbers("change") if n > snapshots[-1]
        ]
        return [
            (self.folder / name).path
            for name in [f"snapshot={snapshots[-1]}", *changes]
        ]
