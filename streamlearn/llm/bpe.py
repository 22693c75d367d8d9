"""Byte-level BPE encoding and decoding from a merge rank table, vectorized with NumPy.

Pieces of similar length are bucketed into a padded matrix. In each iteration, every row merges its
leftmost lowest-ranked pair, shifts the remaining tokens left and looks up the two new pairs in a
hash table. Rows with no merges left are removed from the matrix. Token ids match `tiktoken`, except
for recently added Unicode letters that only one of `tiktoken` and the `regex` package recognizes.
"""

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from streamlearn.llm.frames import with_struct_fields
from streamlearn.llm.segments import CHUNK_BYTES, Encoded, SegmentCache
from streamlearn.llm.texts import Texts, chunk_slices

# Pre-tokenization pattern that GPT-2 and derived models use to split text into pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The cost per row is quadratic in its width, so longer pieces are merged with a heap.
MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

_DECODE_BATCH_ROWS = 256
# Sentinel for both row padding and pairs that do not merge into a token.
_NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary mapping each token's bytes to its rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _MergeRankTable(ranks)
        self._memory = SegmentCache()

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.binary()
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        return to_list_array(*self._memory.encode(texts, self._encode_segments))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _encode_segments(self, texts: Texts) -> Encoded:
        split_texts = list(map(regex.compile(SPLIT_PATTERN).findall, texts.strings()))
        pieces = pa.array(chain.from_iterable(split_texts), pa.string())
        ids, offsets = self._encode_pieces(Texts.of(pieces))
        return (
            ids,
            offsets[lengths_to_offsets(np.fromiter(map(len, split_texts), np.int64))],
        )

    def _encode_pieces(self, pieces: Texts) -> Encoded:
        """Encode each piece into a padded buffer at its byte offset, then drop the padding."""
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths
        byte_ids = self._byte_ids[pieces.data]
        ids = np.full(len(pieces.data), _NO_RANK, np.int32)
        # A piece that is already a token skips merging, even if merging would not produce it.
        piece_bytes = pieces.to_arrow(pa.binary()).to_numpy(zero_copy_only=False)
        ids[starts] = [self._ranks.get(piece, _NO_RANK) for piece in piece_bytes]
        buckets = np.where(
            ids[starts] == _NO_RANK, np.searchsorted(MATRIX_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width + 1), _NO_RANK, np.int32)
            token_mask = np.arange(width + 1) < lengths[rows, None]
            matrix[token_mask] = byte_ids[concat_ranges(starts[rows], lengths[rows])]
            for piece_starts, merged in self._merge_rows(matrix, starts[rows]):
                token_mask = merged != _NO_RANK
                ids[concat_ranges(piece_starts, token_mask.sum(axis=1))] = merged[
                    token_mask
                ]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            piece = slice(starts[row], starts[row] + lengths[row])
            ids[piece] = self._merge_by_heap(
                piece_bytes[row], array("i", byte_ids[piece].tobytes())
            )
        token_positions = np.flatnonzero(ids != _NO_RANK)
        return ids[token_positions], np.searchsorted(token_positions, pieces.offsets)

    def _merge_rows(
        self, ids: np.ndarray, row_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Apply merges, yielding keys and ids as rows finish. Each row must end in padding."""
        ranks = np.full_like(ids, _NO_RANK)
        ranks[:, :-1] = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            column = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), column]
            active = min_ranks != _NO_RANK
            yield row_keys[~active], ids[~active]

            keep_mask = active[:, None] & (
                np.arange(ids.shape[1]) != column[:, None] + 1
            )
            ids, ranks = (
                matrix[keep_mask].reshape(-1, matrix.shape[1] - 1)
                for matrix in (ids, ranks)
            )
            row_keys = row_keys[active]
            column = column[active]
            min_ranks = min_ranks[active]
            row = np.arange(len(ids))
            rows_with_prev = np.flatnonzero(column)
            ids[row, column] = min_ranks
            ranks[row, column] = self._pairs.ranks(min_ranks, ids[row, column + 1])
            prev_index = rows_with_prev, column[rows_with_prev] - 1
            ranks[prev_index] = self._pairs.ranks(
                ids[prev_index], min_ranks[rows_with_prev]
            )

    def _merge_by_heap(self, piece: bytes, ids: array) -> array:
        """Merge one long piece using a min-heap, storing each token's id at its start offset."""
        size = len(piece)
        next_start = array("i", range(1, size + 2))
        prev_start = array("i", range(-1, size))
        heap: list[int] = []

        def get_pair_rank(start: int) -> int | None:
            end = next_start[next_start[start]]
            return self._ranks.get(piece[start:end]) if end <= size else None

        def push_candidate(start: int) -> None:
            if (rank := get_pair_rank(start)) is not None:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if ids[start] != _NO_RANK and get_pair_rank(start) == rank:
                ids[start], ids[next_start[start]] = rank, _NO_RANK
                next_start[start] = next_start[next_start[start]]
                prev_start[next_start[start]] = start
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        return ids


class _MergeRankTable:
    """A hash table with linear probing that maps token id pairs to their merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = len(pair_ranks).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys = np.fromiter(pair_ranks, np.int64)
        values = np.fromiter(pair_ranks.values(), np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        probing = np.flatnonzero(self._collides(slots, keys))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            probing = probing[self._collides(slots[probing], keys[probing])]
        return self._values[slots].reshape(left.shape)

    def _collides(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys >= 0)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace `ids` with the token ids of each full text. Null text produces no tokens.

    Special token strings are encoded as ordinary text.
    """
    return docs.withColumn(
        "ids", _apply_chunked_udf(vocabulary.encode, text_col, "array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from the token ids.

    The result is null if the list is null or contains a null or unknown id.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield vocabulary.decode(batch[start : start + _DECODE_BATCH_ROWS])

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode` in a single Python worker per task."""

    def encode_and_decode(texts: Texts) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return to_struct_array(ids=ids, decoded=vocabulary.decode(ids))

    schema = "ids array<int>, decoded binary"
    return with_struct_fields(
        docs, _apply_chunked_udf(encode_and_decode, text_col, schema)
    )


def _apply_chunked_udf(
    kernel: Callable[[Texts], pa.Array], text_col: str, data_type: str
) -> Column:
    """Apply `kernel` as an Arrow UDF, yielding per chunk because ids use more memory than text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, CHUNK_BYTES):
                yield kernel(Texts.of(batch[chunk]))

    return F.arrow_udf(apply_kernel, data_type).asNondeterministic()(
        F.col(text_col).cast("string")
    )
