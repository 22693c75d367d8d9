"""Input rows for online models, parsed once and partitioned for downstream reads."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from streamlearn.storage.locations import Location
from streamlearn.storage.tables import AppendTable

_TRAINING = "training"
_TEST = "test"
_REJECTED = "rejected"


class BatchJournal:
    """Stores one part per micro-batch, with a partition for each training batch, one for each
    test batch and one for rejected rows.

    Each pass reads only the rows it needs, executors never have to hold an unbounded backlog,
    and a batch can be replayed for training when late rows arrive. If `key` is non-empty, rows
    that appear in multiple parts are deduplicated by it.
    """

    def __init__(self, folder: Location, schema: StructType, key: Sequence[str]):
        self._table = AppendTable(folder)
        self._schema = schema
        self._key = list(key)
        self._parts_of: dict[int, list[int]] = {}
        self._repeats: dict[int, tuple[list[tuple[int, int]], bool]] = {}
        self.last_part = -1
        for part in self._table.parts():
            self._take_note_of(part)

    def add(self, df: DataFrame, part: int) -> None:
        """Write validated rows with `is_training` and `batch_id`. No-op if the part exists."""
        split = F.when(F.col("is_training"), _TRAINING).otherwise(_TEST)
        batch_section = F.concat_ws("_", split, "batch_id")
        section = F.when(F.isnull("reason"), batch_section).otherwise(_REJECTED)
        # Rebalance to avoid small files; otherwise every task would write a file per batch.
        partitioned_df = df.withColumn("section", section).hint("rebalance", "section")
        self._table.append(partitioned_df, part, partition_by=["section"])
        if part > self.last_part:
            self._take_note_of(part)

    def training_batches(self) -> dict[int, int]:
        """Map each training batch ID, in ascending order, to the last part containing its rows."""
        return {
            batch_id: self._parts_of[batch_id][-1]
            for batch_id in sorted(self._parts_of)
        }

    def training_rows(self, since: Mapping[int, int]) -> DataFrame:
        """Return each requested batch's rows from parts after `since[batch_id]`; -1 reads all."""
        partitions = [
            (batch_id, part) for batch_id in since for part in self._parts_of[batch_id]
        ]
        new_partitions = [
            (batch_id, part) for batch_id, part in partitions if part > since[batch_id]
        ]
        df = self._read(_TRAINING, new_partitions)
        if (
            self._key
            and len(new_partitions) > len(since)
            and self._has_repeats(new_partitions)
        ):
            df = df.dropDuplicates(self._key)
        if self._key and (old_partitions := set(partitions) - set(new_partitions)):
            df = df.join(
                self._read(_TRAINING, old_partitions), self._key, "anti"
            ).select(df.columns)
        return df

    def test_batches(self, part: int) -> list[int]:
        return self._batches(_TEST, part)

    def test_rows(self, batch_ids: Iterable[int], part: int) -> DataFrame:
        return self._read(_TEST, [(batch_id, part) for batch_id in batch_ids])

    def rejected_rows(self, part: int) -> DataFrame:
        folder = self._table.part(part) / f"section={_REJECTED}"
        return self._read_folders([folder] if folder.exists() else [])

    def _has_repeats(self, partitions: list[tuple[int, int]]) -> bool:
        """Check the partitions for duplicate keys, shuffling only the key columns. The result is
        cached because late rows in any earlier batch trigger a replay, and parts are immutable.
        """
        batch_id, _ = partitions[0]
        if batch_id not in self._repeats or self._repeats[batch_id][0] != partitions:
            grouped_by_key = self._read(_TRAINING, partitions).groupBy(self._key)
            duplicates_df = grouped_by_key.agg(F.count("*").alias("_rows")).filter(
                "_rows > 1"
            )
            self._repeats[batch_id] = partitions, duplicates_df.count() > 0
        return self._repeats[batch_id][1]

    def _take_note_of(self, part: int) -> None:
        for batch_id in self._batches(_TRAINING, part):
            self._parts_of.setdefault(batch_id, []).append(part)
        self.last_part = part

    def _batches(self, split: str, part: int) -> list[int]:
        parsed_names = (name.partition("_") for name in self._table.part(part).names())
        return sorted(
            int(batch_id)
            for prefix, _, batch_id in parsed_names
            if prefix == f"section={split}"
        )

    def _read(self, split: str, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        return self._read_folders(
            self._table.part(part) / f"section={split}_{batch_id}"
            for batch_id, part in partitions
        )

    def _read_folders(self, folders: Iterable[Location]) -> DataFrame:
        reader = self._table.folder.spark.read.schema(self._schema)
        return reader.parquet(*(folder.path for folder in folders))
