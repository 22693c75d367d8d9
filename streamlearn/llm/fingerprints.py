"""Document fingerprints: a TLSH-style locality-sensitive hash (Oliver, Cheng and Chen, 2013).

A five-byte window slides over the text. The six triplets that include its last byte are hashed
into 256 buckets. The digest stores the quartile of each bucket's count as a two-bit code, so a
small edit affects few buckets and leaves most of the digest unchanged.

A digest is 134 hex digits: a checksum byte, the log-scaled length, the ratios Q1/Q3 and Q2/Q3 in
sixteenths, and the bucket codes.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.llm.arrays import mix64
from streamlearn.llm.frames import apply_text_kernel
from streamlearn.llm.texts import Texts

BUCKETS = 256
# Cap on the distance between two digests. Unrelated random inputs of equal length come close to it.
MAX_DISTANCE = 2 * BUCKETS

_WINDOW = 5
_STEP_BYTES = 64 << 10
_LENGTH_STEP = 1.2
_HEADER_DIGITS = 6
_LOW_BITS_MASK = 0x55555555
# Four odd multipliers per triplet: one for each byte and one to mix their sum.
_HASH_MULTIPLIERS = (
    mix64(np.arange(24, dtype=np.uint64)).astype(np.uint32).reshape(6, 4) | 1
)


def fingerprint(text: Column | str) -> Column:
    """Return the hex digest of a text of any length. Null and empty texts give all zeros."""
    return F.lower(
        F.hex(
            apply_text_kernel(_compute_digests, text, "binary", chunk_bytes=_STEP_BYTES)
        )
    )


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the `fingerprint` column. Identical texts have identical fingerprints."""
    return docs.withColumn("fingerprint", fingerprint(text))


def digest_distance(one: Column | str, other: Column | str) -> Column:
    """Return the distance between two digests, from 0 (identical) to `MAX_DISTANCE`.

    Each bucket adds the difference between its quartile codes, or 6 for opposite extremes. A
    checksum mismatch adds 1. The length and quartile ratios each add 1 for the first step of
    difference and 12 for each further step. Returns null if either digest is null.
    """

    def field_diff(start: int, num_digits: int) -> Column:
        first, second = (
            _number(F.substring(digest, start, num_digits)) for digest in (one, other)
        )
        return F.abs(first - second)

    diffs = [field_diff(3, 2), field_diff(5, 1), field_diff(6, 1)]
    header_distance = F.least(field_diff(1, 2), F.lit(1)) + sum(
        F.greatest(diff, 12 * diff - 11) for diff in diffs
    )
    return F.aggregate(
        F.zip_with(_unpack_buckets(one), _unpack_buckets(other), _code_distance),
        header_distance,
        lambda total, distance: total + distance,
        lambda total: F.when(total > MAX_DISTANCE, MAX_DISTANCE).otherwise(total),
    )


def digest_similarity(one: Column | str, other: Column | str) -> Column:
    """Rescale `digest_distance` to a similarity between 0 and 1, where 1 means identical digests."""
    return 1 - digest_distance(one, other) / MAX_DISTANCE


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def _unpack_buckets(digest: Column | str) -> Column:
    """Parse a digest's bucket codes into an array of 32-bit values."""
    body = F.substring(digest, _HEADER_DIGITS + 1, BUCKETS // 2)
    return F.transform(F.regexp_extract_all(body, F.lit(".{8}"), 0), _number)


def _code_distance(one: Column, other: Column) -> Column:
    """Sum the distances between the two-bit codes packed in two integers."""

    def low_bits(bits: Column) -> Column:
        return bits.bitwiseAND(_LOW_BITS_MASK)

    def high_bits(bits: Column) -> Column:
        return low_bits(F.shiftright(bits, 1))

    diff_bits = one.bitwiseXOR(other)
    both_differ = low_bits(diff_bits).bitwiseAND(high_bits(diff_bits))
    # Both bits differ for 0 vs. 3 (distance 6) and for 1 vs. 2 (distance 1).
    one_vs_two = both_differ.bitwiseAND(low_bits(one).bitwiseXOR(high_bits(one)))
    weighted_masks = [
        (1, low_bits(diff_bits)),
        (2, high_bits(diff_bits)),
        (3, both_differ),
        (-5, one_vs_two),
    ]
    return sum(weight * F.bit_count(mask) for weight, mask in weighted_masks)


def _bucket_counts(texts: Texts) -> np.ndarray:
    """Return a row of bucket counts per text, left-padding with zeros so every byte is counted."""
    pad_width = _WINDOW - 1
    padded = np.insert(texts.data, np.repeat(texts.offsets[:-1], pad_width), 0)
    # Windows that end in the padding are counted in an extra row, which is then dropped.
    row_ids = np.column_stack([np.full(len(texts), len(texts)), np.arange(len(texts))])
    segment_lengths = np.column_stack([np.full(len(texts), pad_width), texts.lengths])
    row_offsets = np.repeat(
        row_ids.ravel().astype(np.uint32) * BUCKETS, segment_lengths.ravel()
    )
    counts = np.zeros((len(texts) + 1) * BUCKETS, np.int64)
    for start in range(pad_width, len(padded), _STEP_BYTES):
        end = min(start + _STEP_BYTES, len(padded))
        current, *previous = (
            padded[start - lag : end - lag].astype(np.uint32) for lag in range(_WINDOW)
        )
        for (second, third), (a, b, c, mixer) in zip(
            combinations(previous, 2), _HASH_MULTIPLIERS
        ):
            hashes = current * a + second * b + third * c
            hashes ^= hashes >> 15
            flat_indices = row_offsets[start:end] + (hashes * mixer >> 24)
            counts += np.bincount(flat_indices, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[:-1]


def _compute_digests(texts: Texts) -> pa.Array:
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    ratios = np.minimum(16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15)
    checksum = counts @ np.arange(BUCKETS) % 251
    log_length = np.floor(np.log1p(texts.lengths) / np.log(_LENGTH_STEP))
    body = codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]
    digests = np.column_stack([checksum, log_length, ratios @ [16, 1], body]).astype(
        np.uint8
    )
    offsets = np.arange(len(texts) + 1) * digests.shape[1]
    return Texts(digests.ravel(), offsets).to_arrow(pa.binary())
