"""Hashing and ragged-array utilities shared by the operators' executor-side code."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each input bit affects every output bit."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_slice_ids = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_slice_ids] - 1) // 8
    slice_ids = np.repeat(long_slice_ids, num_tail_blocks)
    offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_blocks = windows[starts[slice_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[slice_ids] - offsets, mode="clip"
    )
    np.add.at(
        hashes,
        slice_ids,
        mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes + lengths.view(np.uint64))


def hash_sequences(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each `hashes[start:end]`. `base` must be odd."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(prefix_sums), inverse))[starts]
    )


class KeyIndex:
    """Perfect hash index from distinct 64-bit `keys` to their positions.

    Each slot stores the position of the only key that hashes to it, so lookups never compare keys
    and are valid only for indexed keys. Colliding keys go to a smaller table with a different hash.
    """

    def __init__(self, keys: np.ndarray, multiplier: np.uint64 = GOLDEN_RATIO_64):
        bits = len(keys).bit_length() + 2
        self._factor, self._shift = multiplier, 64 - bits
        self._table = np.zeros(1 << bits, np.int32)
        slots = self._slots(keys)
        positions = np.arange(len(keys), dtype=np.int32)
        self._table[slots] = positions
        self._table[slots[self._table.take(slots) != positions]] = -1
        self._sharing = np.flatnonzero(self._table.take(slots) < 0).astype(np.int32)
        if len(self._sharing):
            self._rest = KeyIndex(
                keys.take(self._sharing), mix64(np.array([multiplier]))[0] | 1
            )

    def of(self, keys: np.ndarray) -> np.ndarray:
        positions = self._table.take(self._slots(keys), mode="clip")
        if len(collisions := np.flatnonzero(positions < 0)):
            positions[collisions] = self._sharing.take(
                self._rest.of(keys.take(collisions))
            )
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self._factor >> self._shift).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), lengths


def compress_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_array` for 64-bit values, but encode each list as its length plus zstd data."""
    codec = pa.Codec("zstd", 1)
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    # Byte-shuffle before compressing, since bytes of the same significance tend to be similar.
    blobs = [
        (end - start).to_bytes(4, "little")
        + codec.compress(value_bytes[start:end].T.ravel(), True)
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(blobs, pa.binary())


def decompress_lists(
    compressed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `compress_lists` into values and lengths, like `flatten_lists`."""
    codec = pa.Codec("zstd")
    blobs = compressed.to_pylist()
    lengths = np.array([int.from_bytes(blob[:4], "little") for blob in blobs], np.int64)
    value_bytes = np.empty((lengths.sum(), 8), np.uint8)
    for blob, (start, end) in zip(
        blobs, pairwise(lengths_to_offsets(lengths).tolist())
    ):
        decompressed = codec.decompress(blob[4:], 8 * (end - start), True)
        value_bytes[start:end] = np.frombuffer(decompressed, np.uint8).reshape(8, -1).T
    return value_bytes.view(np.int64).ravel(), lengths


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
