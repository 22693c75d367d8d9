"""Labelled lines from training topics, parsed and feature-hashed once for reuse across fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, functions as F

from streamlearn.execution import run_concurrently
from streamlearn.models import Record
from streamlearn.operators.features import with_feature_vector
from streamlearn.operators.quarantine import rejected
from streamlearn.operators.records import check_labelled_lines
from streamlearn.schemas import RECORD_KEY
from streamlearn.sources.messages import (
    OFFSET_SCHEMA,
    Messages,
    filter_after_offsets,
    get_last_offsets,
)
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import Location
from streamlearn.storage.tables import AppendTable


class HashedLines:
    """A table loaded incrementally by topic offset. Invalid lines are also written to `quarantine`."""

    def __init__(
        self, source: Messages, topics: Sequence[str], folder: Location, buckets: int
    ):
        self.quarantine = AppendTable(folder / "training_quarantine")
        self._source = source
        self._topics = sorted(set(topics))
        self._buckets = buckets
        self._table = AppendTable((folder / "hashed_lines").make_folder())
        self._offsets = Ledger(folder / "hashed_offsets", OFFSET_SCHEMA)

    def refreshed(self) -> DataFrame:
        """Ingest new records and return all lines with `reason`, `label` and `features`."""
        records_df = self._source.read(self._topics)
        part = self._table.next_part()
        reader = self._table.folder.spark.read.schema(self._hashed(records_df).schema)
        new_records_df = filter_after_offsets(
            records_df, self._offsets_up_to(part - 1, reader)
        )
        if part == 0 or not new_records_df.isEmpty():
            self._table.append(self._hashed(new_records_df), part)
            self._offsets_up_to(part, reader)
        return reader.parquet(self._table.folder.path, recursiveFileLookup=True)

    def _offsets_up_to(self, part: int, reader: DataFrameReader) -> list[Record]:
        """Return the offsets up to `part`, committing them if needed as the part's final step."""
        if part < 0:
            return []
        if (entry_name := f"part_{part}") not in self._offsets:
            lines_df = reader.parquet(self._table.part(part).path)
            rejected_df = rejected(lines_df).select(
                *RECORD_KEY, "msg_ts", "msg_value", "reason"
            )
            offsets, _ = run_concurrently(
                lines_df.sparkSession,
                lambda: get_last_offsets(
                    lines_df, self._offsets_up_to(part - 1, reader)
                ),
                lambda: self.quarantine.append(rejected_df.hint("rebalance"), part),
            )
            self._offsets.put(entry_name, offsets)
        return self._offsets.get(entry_name)

    def _hashed(self, records_df: DataFrame) -> DataFrame:
        validated_df = check_labelled_lines(records_df, classes=2)
        rejected_value = F.when(F.isnotnull("reason"), F.col("msg_value")).alias(
            "msg_value"
        )
        features_df = with_feature_vector(validated_df, self._buckets)
        return features_df.select(
            *RECORD_KEY, "msg_ts", rejected_value, "reason", "label", "features"
        )
