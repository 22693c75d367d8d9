"""Pack consecutive rows into compressed bundles so their texts are stored and shuffled together."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from streamlearn.llm.arrays import lengths_to_offsets, run_offsets
from streamlearn.llm.texts import Texts

# Per-row overhead added to the text size, so that bundles of empty texts are also bounded.
_ROW_BYTES = 64


def bundle_rows(df: DataFrame, text: str, size: int) -> DataFrame:
    """Return a `bundle` id and serialized `content` for roughly every `size` text bytes in a task.

    `df` must have a struct column `row`, and `text` names its text field.
    """
    row_size = (
        F.zeroifnull(F.octet_length(F.col("row")[text])).cast("long") + _ROW_BYTES
    )
    sized_df = df.select("row", row_size.alias("bytes"))
    bundles_df = sized_df.mapInArrow(partial(_contents, size), "content binary")
    return bundles_df.select(F.monotonically_increasing_id().alias("bundle"), "content")


def deserialize_bundle(content: pa.BinaryScalar) -> pa.StructArray:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batches = pa.ipc.open_stream(content.as_buffer(), options=options)
    return pa.concat_arrays([batch["row"] for batch in batches])


def texts_in(
    text: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Texts]]:
    """Yield the id and texts of each bundle in a task."""
    for batch in batches:
        for bundle_id, content in zip(batch["bundle"], batch["content"]):
            yield bundle_id.as_py(), Texts.of(deserialize_bundle(content).field(text))


def _contents(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    for _, parts in groupby(_split_into_bundles(size, batches), lambda part: part[0]):
        table = pa.Table.from_batches(batch for _, batch in parts)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _split_into_bundles(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at bundle boundaries, yielding each slice with its task-local bundle index."""
    total_bytes = 0
    for batch in filter(len, batches):
        offsets = total_bytes + lengths_to_offsets(batch["bytes"].to_numpy())
        total_bytes = offsets[-1]
        bundle_indices = offsets[:-1] // size
        for start, end in pairwise(run_offsets(bundle_indices).tolist()):
            yield bundle_indices[start], batch.select(["row"])[start:end]
