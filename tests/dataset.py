"""Load a directory of input tables as plain Python rows, using the reference parsers."""

from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force

MICROS_PER_SECOND = 1_000_000

# Per feed: whether lines are labelled, the feature dimension, and the class count if fixed.
FEEDS = {
    "vector_lines": (False, 3),
    "point_lines": (True, 3),
    "regression_lines": (True, 8),
    "binary_lines": (True, 8, 2),
}


class Dataset:
    def __init__(self, folder: Path):
        self.path = str(folder)

    @cache
    def rows(self, name):
        """Return a table's rows, with timestamps as epoch microseconds."""
        table = pq.read_table(f"{self.path}/{name}.parquet")
        fields = [
            field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
            for field in table.schema
        ]
        return [
            SimpleNamespace(**row) for row in table.cast(pa.schema(fields)).to_pylist()
        ]

    @cache
    def records(self, name):
        for row in self.rows(name):
            row.key = (row.topic, row.msg_partition, row.msg_offset)
            row.sender, row.text = map(brute_force.decode, (row.msg_key, row.msg_value))
            row.words = row.text
            if name == "training_messages":
                row.reason, row.label, row.words = brute_force.parse_labelled(row.text)
        return self.rows(name)

    def messages(self, topic=None):
        """Return the input records with non-null text, optionally filtered by topic."""
        records = self.records("input_messages")
        return [
            row
            for row in records
            if row.words is not None and topic in (None, row.topic)
        ]

    def labelled_lines(self, topic, classes=2):
        records = self.records("training_messages")
        return [
            row for row in records if row.topic == topic and row.label in range(classes)
        ]

    @cached_property
    def examples(self):
        rows = self.rows("labelled_texts")
        return [row for row in rows if row.label in (0, 1) and row.words is not None]

    @cache
    def lines(self, feed):
        for row in self.rows(feed):
            row.key, row.batch_id = (row.file_id, row.line_no), row.file_ts // (
                5 * MICROS_PER_SECOND
            )
            row.reason, row.label, row.features = brute_force.parse_numeric(
                row.line, *FEEDS[feed]
            )
        return self.rows(feed)

    def points(self, feed, folder=None):
        """Return a feed's valid lines, optionally filtered by folder."""
        valid_rows = [row for row in self.lines(feed) if row.reason is None]
        return [row for row in valid_rows if folder is None or row.folder == folder]

    def centres(self, set_name):
        """Return the initial (centres, weights) of the named set."""
        rows = [row for row in self.rows("start_centres") if row.set_name == set_name]
        rows.sort(key=lambda row: row.cluster_no)
        return [row.centre for row in rows], [row.weight for row in rows]

    @cached_property
    def models(self):
        """The logged models in ascending version order."""
        weights = brute_force.group_by_key(
            self.rows("model_weights"), lambda row: row.model_version
        )
        models = [
            Model(row, weights.get(row.model_version, []))
            for row in self.rows("model_log")
        ]
        return sorted(models, key=lambda model: model.version)


class Model:
    def __init__(self, log_entry, weights):
        self.version = log_entry.model_version
        self.topic = log_entry.topic
        self.intercept = log_entry.intercept
        self.committed_at = log_entry.committed_at
        self.coefs = {row.bucket_no: row.coef for row in weights}

    def margin(self, text):
        counts = brute_force.bucket_counts(text)
        return self.intercept + sum(
            self.coefs.get(n, 0) * count for n, count in counts.items()
        )

    def scores(self, text):
        """Return (p_positive, prediction) for the text."""
        margin = self.margin(text)
        return float(brute_force.sigmoid(margin)), float(margin > 0)
