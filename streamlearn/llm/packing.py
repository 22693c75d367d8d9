"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

A 2,700-token document is split into sequences of 1024, 1024, 512, 128, 8 and 4 tokens. Sequences
never cross document boundaries or need padding. They are bucketed by length, and a training batch
takes a fixed number of tokens from one bucket. Everything runs map-side, without a shuffle.
"""

import re
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from streamlearn.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_group_ids,
)
from streamlearn.llm.frames import iter_text_chunks
from streamlearn.llm.segments import (
    CHUNK_BYTES,
    PUNCTUATION,
    Encoded,
    SegmentCache,
    merge_segments_at_spaces,
)
from streamlearn.llm.texts import Texts, chunk_slices

_PIECES_SCHEMA = """
    doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bucket int,
    batch_place long, ids array<int>
"""


class TextTokenizer:
    """A tokenizer loaded from a local `tokenizers` file. Does not add special tokens.

    As in that library, a special token string in the input is encoded as that token unless
    `specials_as_text` is set.
    """

    def __init__(self, path: str | Path, specials_as_text: bool = False):
        self._specials_as_text = specials_as_text
        self._memory = SegmentCache()
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: Texts) -> Encoded:
        if self._splits_at_spaces:
            return self._memory.encode(texts, self._encode_segments)
        encoded = [self._ids(text) for text in texts.strings()]
        counts = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            counts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether this is a plain byte-level BPE, so segments can be encoded independently."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and not tokenizer.model.continuing_subword_prefix
            and not tokenizer.model.end_of_word_suffix
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and all(
                re.fullmatch("<[!-~]+", token.content) and not token.rstrip
                for token in added_tokens
            )
            and not any(
                mark in token.content for token in added_tokens for mark in PUNCTUATION
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        tokens, ids = zip(*self._tokenizer.get_vocab().items())
        return np.bincount(ids, list(map(len, tokens))).astype(np.int64)

    def _ids(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids

    def _encode_segments(self, texts: Texts) -> Encoded:
        """Encode segments in batches, then recover their boundaries from the token byte lengths."""
        merged = merge_segments_at_spaces(texts)
        strings = merged.strings()
        encoded = (
            self._ids(strings[part])
            for part in chunk_slices(merged.to_arrow(), 64 << 10)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), texts.offsets
        )


def pack(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 8192,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the tokens into sequences.

    Returns one row per sequence:

    - `doc_id`, `doc_tokens`: the source document's id and token count;
    - `start`, `length`, `ids`: the token offset, count and ids; longer sequences come first;
    - `ids_crc32`: the CRC-32 of the ids as little-endian 32-bit integers;
    - `sequence_id`: unique, but not consecutive;
    - `bucket`: the base-2 logarithm of the length;
    - `batch_id`: shared by sequences from one bucket that total `batch_tokens` tokens. Only the
      last batch of each bucket in each input partition can be smaller.

    A null or empty text produces the single token `end_id`. Each row of `docs` is packed
    independently, even if its id is null or duplicated. Other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
    )
    pack_partition = partial(
        _tokenize_and_split, tokenizer, max_length, end_id, batch_tokens
    )
    sequences = texts.mapInArrow(pack_partition, _PIECES_SCHEMA)
    sequences = sequences.withColumn("sequence_id", F.monotonically_increasing_id())
    # A batch takes the id of its first sequence, which is `batch_place` rows earlier.
    return sequences.withColumn("batch_id", F.expr("sequence_id - batch_place")).drop(
        "batch_place"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet table, partitioned by bucket and in batch order."""
    sorted_df = sequences.sortWithinPartitions("bucket", "sequence_id")
    sorted_df.write.parquet(path, partitionBy="bucket")


def _decompose(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket of each sequence.

    A document's full-length sequences come first, followed by one per set bit of the remainder.
    """
    buckets = np.arange(max_length.bit_length())[::-1]
    counts = doc_tokens[:, None] >> buckets
    counts[:, 1:] &= 1
    return lengths_to_group_ids(counts.sum(axis=1)), np.repeat(
        np.tile(buckets, len(counts)), counts.ravel()
    )


class _BucketBatcher:
    """Assigns a task's sequences to batches, keeping one open batch per bucket."""

    def __init__(self, batch_tokens: int):
        self._batch_tokens = batch_tokens
        self._rows_seen = 0
        self._open: dict[int, np.ndarray] = {}

    def places(self, buckets: np.ndarray) -> np.ndarray:
        """Batch the next sequences and return each one's row offset from the start of its batch."""
        offsets = np.empty(len(buckets), np.int64)
        for bucket in np.unique(buckets).tolist():
            new_rows = np.flatnonzero(buckets == bucket)
            batch_size = self._batch_tokens >> bucket
            rows = np.concatenate(
                [self._open.get(bucket, new_rows[:0]), self._rows_seen + new_rows]
            )
            offsets[new_rows] = (
                rows - rows[np.arange(len(rows)) // batch_size * batch_size]
            )[-len(new_rows) :]
            self._open[bucket] = rows[len(rows) // batch_size * batch_size :]
        self._rows_seen += len(buckets)
        return offsets


def _tokenize_and_split(
    tokenizer: TextTokenizer,
    max_length: int,
    end_id: int,
    batch_tokens: int,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batcher = _BucketBatcher(batch_tokens)
    for chunk, texts in iter_text_chunks(rows, CHUNK_BYTES):
        ids, offsets = tokenizer.encode(texts)
        ids, doc_tokens = (
            np.insert(ids, offsets[1:], end_id).astype("<i4"),
            np.diff(offsets) + 1,
        )
        doc_idx, buckets = _decompose(doc_tokens, max_length)
        sequence_offsets = lengths_to_offsets(1 << buckets)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(sequence_offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": sequence_offsets[:-1]
                - lengths_to_offsets(doc_tokens)[doc_idx],
                "length": 1 << buckets,
                "ids_crc32": checksums,
                "doc_tokens": doc_tokens[doc_idx],
                "bucket": buckets.astype(np.int32),
                "batch_place": batcher.places(buckets),
                "ids": to_list_array(ids, sequence_offsets),
            }
        )
