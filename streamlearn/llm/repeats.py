"""Substring deduplication: remove every passage that occurs more than once in a corpus.

1. Recompression assigns each word window an anchor symbol, which is the same for identical windows.
   About a dozen adjacent windows share an anchor, reducing the shuffled rows by the same factor.
2. A window whose anchor occurs once in the corpus is unique. The rest form *candidate* passages.
3. Each candidate window is verified using a 96-bit hash of all its words.

Both aggregations look for keys that occur exactly *once*, so the position comes directly from the
aggregate. This avoids skew: even a passage found in a third of all documents is reduced to one row
per task before the shuffle, and it is never used as a join key.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.llm.arrays import (
    MIX_MULTIPLIERS,
    range_coverage_mask,
    flatten_lists,
    hash_sequences,
    to_list_array,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    run_offsets,
    to_struct_array,
    find_true_runs,
)
from streamlearn.llm.frames import (
    map_chunks,
    temp_column_name,
    with_struct_fields,
    left_join_as_struct,
)
from streamlearn.llm.recompression import compute_window_anchors
from streamlearn.llm.scratch import Scratch
from streamlearn.llm.texts import Texts, Words, chunk_slices
from streamlearn.storage.locations import checkpoint_to_shared_folder

# Rows are keyed by id and text hash, so ids may be duplicated or null.
_KEY_COLUMNS = ["doc_id", "text_hash"]
_KEY_SCHEMA = "doc_id long, text_hash long"
_REMOVAL_SCHEMA = """
    kept_text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>
"""


def remove_repeats(
    docs: DataFrame, width: int = 35, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove all words covered by a `width`-word window that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single document or in duplicate rows. These columns are added
    to each row, replacing any existing columns with the same names:

    - `kept_text`: the text without the removed words and their trailing whitespace;
    - `n_words`, `n_removed`: the original and removed word counts;
    - `removed`: the removed passages as zero-based, end-exclusive ranges of word indices.

    Texts shorter than `width` words are unchanged. A null text has no words and stays null.
    """
    result_col = temp_column_name()
    return with_struct_fields(
        _with_removal_result(docs, result_col, width, doc_id, text), F.col(result_col)
    ).drop(result_col)


def strip_repeats(
    docs: DataFrame, width: int = 35, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace each text with its `remove_repeats` result, dropping rows that lose all their words."""
    result_col = temp_column_name()
    df = _with_removal_result(docs, result_col, width, doc_id, text)
    df = df.filter(
        f"{result_col}.n_removed = 0 OR {result_col}.n_removed < {result_col}.n_words"
    )
    return df.withColumn(text, F.col(result_col)["kept_text"]).drop(result_col)


def _with_removal_result(
    docs: DataFrame, result_col: str, width: int, doc_id: str, text: str
) -> DataFrame:
    if width < 1:
        raise ValueError("a window needs at least one word")
    content = F.col(text).cast("string")
    join_keys = {"doc_id": F.col(doc_id).cast("long"), "text_hash": F.xxhash64(content)}
    texts = docs.select(
        *(value.alias(name) for name, value in join_keys.items()), content.alias("text")
    )
    with Scratch(docs.sparkSession, "repeats") as scratch:
        candidates = scratch.table(
            _find_candidate_ranges(
                texts, scratch.table(_find_unique_ranges(texts, width)), width
            )
        )
        duplicate_ranges = checkpoint_to_shared_folder(
            scratch.table(_verify_candidates(candidates, width))
        )

    ranges_col = temp_column_name()
    result = _make_removal_udf(width)(
        content, F.col(ranges_col)["firsts"], F.col(ranges_col)["ends"]
    )
    return (
        left_join_as_struct(docs, duplicate_ranges, ranges_col, **join_keys)
        .withColumn(result_col, result)
        .drop(ranges_col)
    )


def _filter_singletons(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the non-key columns of rows whose key occurs exactly once."""
    value_cols = [name for name in df.columns if name not in key_cols]
    counted = df.groupBy(*key_cols).agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in value_cols)
    )
    return counted.filter("n = 1").select(value_cols)


def _find_unique_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ranges of windows whose anchor is unique in the corpus."""
    schema = f"{_KEY_SCHEMA}, symbol long, first int, end int"
    anchors = map_chunks(texts, partial(_extract_anchor_ranges, width=width), schema)
    return _collect_document_ranges(_filter_singletons(anchors, "symbol"))


def _collect_document_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's `first` and `end` bounds, dropping values that appear as both."""
    starts = F.collect_list("first")
    ends = F.collect_list("end")
    return ranges.groupBy(_KEY_COLUMNS).agg(
        F.sort_array(F.array_except(starts, ends)).alias("firsts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )


def _find_candidate_ranges(
    texts: DataFrame, unique_ranges: DataFrame, width: int
) -> DataFrame:
    """Return each maximal range of windows outside `unique_ranges`, with the `text` it covers."""
    df = left_join_as_struct(
        texts, unique_ranges, "cleared", **{name: F.col(name) for name in _KEY_COLUMNS}
    )
    df = df.select(*_KEY_COLUMNS, "text", "cleared.firsts", "cleared.ends")
    schema = f"{_KEY_SCHEMA}, first int, end int, text string"
    return map_chunks(df, partial(_extract_candidate_passages, width=width), schema)


def _verify_candidates(candidates: DataFrame, width: int) -> DataFrame:
    """Return each document's ranges of windows that are confirmed to occur more than once."""
    schema = f"{_KEY_SCHEMA}, hash long, check int, place int"
    windows = map_chunks(candidates, partial(_hash_windows, width=width), schema)
    # A unique window splits its candidate range: one range ends at it and the next starts after it.
    gaps = _filter_singletons(windows, "hash", "check").selectExpr(
        *_KEY_COLUMNS, "place + 1", "place"
    )
    bounds = candidates.select(*_KEY_COLUMNS, "first", "end").union(gaps)
    return _collect_document_ranges(bounds).filter(F.size("firsts") > 0)


def _window_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the text index of every window."""
    counts = np.maximum(words.counts - width + 1, 0)
    return concat_ranges(words.offsets[:-1], counts), lengths_to_group_ids(counts)


def _to_global_word_indices(index_lists: pa.ListArray, words: Words) -> np.ndarray:
    """Convert per-text word indices to indices into the flattened `words`."""
    local_indices, counts = flatten_lists(index_lists)
    return local_indices + np.repeat(words.offsets[:-1], counts)


def _build_keyed_batch(
    chunk: pa.RecordBatch, row_idx: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: chunk[name].take(row_idx) for name in _KEY_COLUMNS} | columns
    )


def _extract_anchor_ranges(
    chunk: pa.RecordBatch, texts: Texts, width: int
) -> pa.RecordBatch:
    """Return one row per range of consecutive windows that share an anchor."""
    words = texts.words()
    starts, text_idx = _window_starts(words, width)
    names, positions = (
        column[starts] for column in compute_window_anchors(words.hashes(), width)
    )
    offsets = run_offsets(names, positions)
    run_starts = offsets[:-1]
    first = (starts[run_starts] - words.offsets[text_idx[run_starts]]).astype(np.int32)
    end = first + np.diff(offsets).astype(np.int32)
    return _build_keyed_batch(
        chunk,
        text_idx[run_starts],
        symbol=names[run_starts].view(np.int64),
        first=first,
        end=end,
    )


def _extract_candidate_passages(
    chunk: pa.RecordBatch, texts: Texts, width: int
) -> pa.RecordBatch:
    words = texts.words()
    is_window_start = np.zeros(len(words), bool)
    is_window_start[_window_starts(words, width)[0]] = True
    bounds = (
        _to_global_word_indices(chunk[name], words) for name in ("firsts", "ends")
    )
    starts, ends = find_true_runs(
        is_window_start > range_coverage_mask(*bounds, len(words)), words.offsets
    )
    text_idx = words.text_of(starts)
    sizes = words.ends[ends + width - 2] - words.starts[starts]
    passages = Texts(
        texts.data[concat_ranges(words.starts[starts], sizes)],
        lengths_to_offsets(sizes),
    )
    first, end = (
        (bound - words.offsets[text_idx]).astype(np.int32) for bound in (starts, ends)
    )
    return _build_keyed_batch(
        chunk, text_idx, first=first, end=end, text=passages.to_arrow()
    )


def _hash_windows(chunk: pa.RecordBatch, passages: Texts, width: int) -> pa.RecordBatch:
    words = passages.words()
    starts, text_idx = _window_starts(words, width)
    hashes = words.hashes()
    primary_hash, check_hash = (
        hash_sequences(hashes, starts, starts + width, base) for base in MIX_MULTIPLIERS
    )
    positions = (
        starts - words.offsets[text_idx] + chunk["first"].to_numpy()[text_idx]
    ).astype(np.int32)
    return _build_keyed_batch(
        chunk,
        text_idx,
        hash=primary_hash.view(np.int64),
        check=check_hash.astype(np.int32),
        place=positions,
    )


def _make_removal_udf(width: int) -> Callable[..., Column]:
    def remove_ranges(
        text: pa.Array, window_starts: pa.Array, window_ends: pa.Array
    ) -> pa.Array:
        slices = chunk_slices(text)
        return pa.concat_arrays(
            [
                _remove_window_ranges(text[s], window_starts[s], window_ends[s], width)
                for s in slices
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(remove_ranges, _REMOVAL_SCHEMA).asNondeterministic()


def _remove_window_ranges(
    column: pa.Array, window_starts: pa.Array, window_ends: pa.Array, width: int
) -> pa.StructArray:
    """Remove the words covered by the given window ranges."""
    texts = Texts.of(column)
    words = texts.words()
    is_removed = range_coverage_mask(
        _to_global_word_indices(window_starts, words),
        _to_global_word_indices(window_ends, words) + width - 1,
        len(words),
    )
    starts, stops = find_true_runs(is_removed, words.offsets)
    text_idx = words.text_of(starts)
    offsets = np.searchsorted(starts, words.offsets)

    next_word_start = np.append(words.starts, len(texts.data))[stops]
    sizes = (
        np.minimum(next_word_start, texts.offsets[text_idx + 1]) - words.starts[starts]
    )
    data = np.delete(texts.data, concat_ranges(words.starts[starts], sizes))
    kept_text = Texts(
        data, texts.offsets - lengths_to_offsets(sizes)[offsets]
    ).to_arrow()
    passages = to_struct_array(
        start=starts - words.offsets[text_idx], end=stops - words.offsets[text_idx]
    )
    return to_struct_array(
        kept_text=pc.if_else(column.is_valid(), kept_text, None),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(stops - starts)[offsets]),
        removed=to_list_array(passages, offsets),
    )
