"""Batches of texts stored as a flat byte array for vectorized processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlearn.llm.arrays import (
    hash_bytes,
    lengths_to_offsets,
    run_offsets,
    find_true_runs,
)

# Small enough for a chunk's intermediate arrays to fit in a core's CPU cache.
CHUNK_BYTES = 256 << 10
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of `data`. Words `offsets[i]:offsets[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, data_type: pa.DataType = pa.string()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def strings(self) -> list[str]:
        """Decode each text, replacing invalid UTF-8 with U+FFFD."""
        data = self.data.tobytes()
        bounds = pairwise(self.offsets.tolist())
        return [data[start:end].decode(errors="replace") for start, end in bounds]

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Return the maximal runs of bytes in `word_mask` (default: all but ASCII whitespace)."""
        if word_mask is None:
            word_mask = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        starts, ends = find_true_runs(word_mask, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole texts. Only the last text may overrun `chunk_bytes`."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))
