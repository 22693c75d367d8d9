"""Helpers for running vectorized kernels on a text column and adding the results to a DataFrame."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.llm.texts import CHUNK_BYTES, Texts, chunk_slices


def apply_text_kernel(
    kernel: Callable[[Texts], pa.Array],
    text: Column | str,
    data_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF that returns one value per text.

    The kernel receives chunks of whole texts, with nulls treated as empty strings.
    """

    def apply(column: pa.Array) -> pa.Array:
        slices = chunk_slices(column, chunk_bytes)
        return pa.concat_arrays(
            [kernel(Texts.of(column[chunk_slice])) for chunk_slice in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of its result.
    kernel_udf = F.arrow_udf(apply, data_type).asNondeterministic()
    return kernel_udf((F.col(text) if isinstance(text, str) else text).cast("string"))


def map_chunks(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch, Texts], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each chunk of `rows` and its `text` column, returning the output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            kernel(chunk, texts)
            for chunk, texts in iter_text_chunks(batches, chunk_bytes)
        )

    return rows.mapInArrow(apply, schema)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split a partition's batches into chunks and yield each with its `text` column as `Texts`."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice], Texts.of(batch["text"][chunk_slice])


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def left_join_as_struct(
    rows: DataFrame, table: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join `table` on `keys`, adding the matching row as the struct `name` (null if unmatched).

    The join is null-safe. Column names in `rows` may overlap with those in `table`.
    """
    struct_df = table.select(F.struct("*").alias(name))
    join_condition = [value.eqNullSafe(F.col(name)[key]) for key, value in keys.items()]
    return rows.join(struct_df, join_condition, "left")
