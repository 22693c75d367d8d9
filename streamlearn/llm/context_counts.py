"""Exact byte n-gram counts and the per-bit log-odds derived from them.

An n-gram (*gram*) is a context of `order` bytes plus the next byte, packed losslessly into one
integer. The number of n-grams grows with the corpus, so they are kept in a table sharded by
context. Only the most frequent n-grams are broadcast. The rest are looked up in their shards.

Lists of n-grams, counts and log-odds are compressed for storage and shuffles, and each task
decompresses only a few at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from streamlearn.llm.arrays import (
    compress_lists,
    decompress_lists,
    sliding_uint64,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from streamlearn.llm.frames import iter_text_chunks
from streamlearn.llm.scratch import Scratch
from streamlearn.llm.texts import Texts, chunk_slices
from streamlearn.storage.locations import checkpoint_to_shared_folder

# Quantization step for log-odds, which are stored as one byte each.
ODDS_STEP = 1 / 12
# Maximum number of n-grams to broadcast, at 16 bytes each. Does not affect the results.
FREQUENT_GRAMS = 1 << 21
# Bytes of text that a task processes at a time.
BUNDLE_BYTES = 4 << 20

# This byte never occurs in UTF-8, so it is safe as an end-of-text marker.
_END_MARKER = 0xFF
_HISTORY_BYTES = 7
_PRIOR_COUNT = 0.4
# Each order gets one shard per this many bytes of training text, or possible n-grams if fewer.
_SHARD_BYTES = 4 << 20
# Elements per slice, sized to fit in a CPU core's cache.
_SLICE_SIZE = 1 << 15
_COUNTS_SCHEMA = "order long, shard long, grams binary, counts binary"
_RESPONSE_SCHEMA = "bundle long, order long, shard long, odds binary"

# Maps each order to its number of shards.
ShardCounts = dict[int, int]
# Iterator of (bundle id, texts) pairs.
Bundles = Iterator[tuple[int, Texts]]


@dataclass(frozen=True)
class ContextCounts:
    """Sharded n-gram counts. `stored` is `table` with its list columns compressed."""

    stored: DataFrame
    shards: ShardCounts
    frequent: "FrequentGrams"

    @classmethod
    def of(cls, texts: DataFrame, orders: list[int]) -> "ContextCounts":
        """Count all n-grams of the given orders in the `text` column.

        Only the highest order is counted directly. Lower orders are aggregated from its counts.
        """
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = {
            order: 1 + min(total_bytes, 256 ** (order + 1)) // _SHARD_BYTES
            for order in orders
        }
        with Scratch(texts.sparkSession, "contexts") as scratch:
            highest_order_df = scratch.table(
                _aggregate_counts(texts, partial(_count_highest_order, shards))
            )
            lower_orders_df = scratch.table(
                _aggregate_counts(
                    highest_order_df, partial(_count_lower_orders, shards)
                )
            )
            counts_df = checkpoint_to_shared_folder(
                highest_order_df.union(lower_orders_df)
            )
        return cls(
            counts_df,
            shards,
            FrequentGrams(_broadcast_frequent(counts_df, orders), shards),
        )

    @property
    def table(self) -> DataFrame:
        """One row per order and shard, with its sorted `grams` and their `counts`."""
        return self.stored.mapInArrow(
            _decompress_count_batches, _COUNTS_SCHEMA.replace("binary", "array<long>")
        )

    def rare_odds(
        self, rows: DataFrame, read: Callable[..., Bundles] | None = None
    ) -> DataFrame:
        """Look up `odds` for all non-broadcast n-grams, keyed by `bundle`, order and shard.

        Lookups are deduplicated within each bundle. `read` extracts bundles from a task's batches.
        By default, each row must have a `text`, and rows of the same `bundle` must be contiguous.
        """
        schema = "bundle long, order long, shard long, grams binary"
        requests_df = rows.mapInArrow(
            partial(
                _build_lookup_requests,
                self.frequent,
                self.shards,
                read or _iter_bundles,
            ),
            schema,
        )
        # Sort each shard directly before its requests to avoid copying it to every request.
        combined_df = self.stored.unionByName(requests_df, allowMissingColumns=True)
        sorted_df = combined_df.repartition("order", "shard").sortWithinPartitions(
            "order", "shard", F.asc_nulls_first("bundle")
        )
        return sorted_df.mapInArrow(_resolve_lookup_requests, _RESPONSE_SCHEMA)


class FrequentGrams:
    """Broadcast n-grams, each with eight one-byte log-odds favouring the bits of its last byte."""

    def __init__(self, grams_and_odds: Broadcast, shards: ShardCounts):
        self._broadcast = grams_and_odds
        self._shards = shards

    def lacks(self, order: int, grams: np.ndarray) -> np.ndarray:
        return self._places(order, grams) < 0

    def odds(self, responses: pa.Table, order: int, grams: np.ndarray) -> np.ndarray:
        """Return log-odds for all of a bundle's sorted, distinct n-grams, given its `rare_odds`."""
        indices = self._places(order, grams)
        odds = np.empty(len(grams), np.int64)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        odds[hits] = self._broadcast.value[order][1][indices[hits]]
        if len(misses):
            # Responses omit the n-grams, so match them to the requests by position.
            order_responses = responses.filter(
                responses["order"].to_numpy() == order
            ).sort_by("shard")
            request_indices, _ = _sort_by_shard(grams[misses], self._shards[order])
            odds[misses[request_indices]] = decompress_lists(order_responses["odds"])[0]
        return odds

    def _places(self, order: int, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's index in the broadcast, or -1. Fastest on nearly sorted input."""
        frequent_grams, _ = self._broadcast.value[order]
        if not len(frequent_grams):
            return np.full(len(grams), -1)
        indices = np.searchsorted(frequent_grams, grams)
        indices[frequent_grams.take(indices, mode="clip") != grams] = -1
        return indices


def build_histories(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte (high bits) with the previous seven into a uint64. Also return text starts."""
    separator = np.uint8([_END_MARKER] + [0] * _HISTORY_BYTES)
    positions = np.repeat(texts.offsets, len(separator))
    separators = np.tile(separator, len(texts.offsets))
    data = np.insert(texts.lowered().data, positions, separators)[1:]
    return sliding_uint64(data), texts.offsets[:-1] + len(separator) * np.arange(
        len(texts)
    )


def concat_histories(texts: Texts) -> np.ndarray:
    """Return the histories of all bytes and end markers, without padding between texts."""
    lengths = np.column_stack([texts.lengths + 1, np.full(len(texts), _HISTORY_BYTES)])
    in_text = np.repeat(np.tile([True, False], len(texts)), lengths.ravel())
    return build_histories(texts)[0][: len(in_text)][in_text]


def extract_ngrams(histories: np.ndarray, order: int) -> np.ndarray:
    """Extract n-grams with the context in the high bits, so that sorting groups them by context."""
    return (histories << 8 >> 64 - 8 * order << 8 | histories >> 56).view(np.int64)


def count_ngrams(histories: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams in `histories` and their counts."""
    grams = np.empty(len(histories), np.int64)
    for start in range(0, len(grams), _SLICE_SIZE):
        grams[start : start + _SLICE_SIZE] = extract_ngrams(
            histories[start : start + _SLICE_SIZE], order
        )
    return _count_unique_inplace(grams)


def truncate_ngrams(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    """Drop the oldest `num_bytes` bytes from each n-gram's context."""
    return (grams.view(np.uint64) >> 8 * (num_bytes + 1) << 8).view(
        np.int64
    ) | grams & 255


def distinct(grams: np.ndarray) -> np.ndarray:
    """Return the n-grams sorted and deduplicated."""
    sorted_grams = np.sort(grams)
    return sorted_grams[run_offsets(sorted_grams)[:-1]]


def _count_unique_inplace(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and counts like `np.unique`, but sort the input in place."""
    grams.sort()
    offsets = run_offsets(grams)
    return grams[offsets[:-1]], np.diff(offsets)


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(grams, kind="stable")
    grams = grams[sort_indices]
    run_starts = run_offsets(grams)[:-1]
    return grams[run_starts], np.add.reduceat(counts[sort_indices], run_starts)


def _sort_by_shard(grams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the n-grams by shard, and the sorted shard ids."""
    shard_ids = mix64((grams >> 8).view(np.uint64)) % shards
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
    )
    return sort_indices, shard_ids[sort_indices].view(np.int64)


def _partition_by_shard(
    order: int, shards: ShardCounts, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Partition all columns by the shard of `grams`, returning one row per non-empty shard."""
    sort_indices, shard_ids = _sort_by_shard(columns["grams"], shards[order])
    offsets = run_offsets(shard_ids)
    keys = {"order": np.full(len(offsets) - 1, order), "shard": shard_ids[offsets[:-1]]}
    return keys | {
        name: compress_lists(values[sort_indices], offsets)
        for name, values in columns.items()
    }


def _decode_ngram_counts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return decompress_lists(rows["grams"])[0], decompress_lists(rows["counts"])[0]


def _count_highest_order(
    shards: ShardCounts, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_chunks(rows, BUNDLE_BYTES):
        grams, counts = count_ngrams(concat_histories(texts), max(shards))
        yield pa.record_batch(
            _partition_by_shard(max(shards), shards, grams=grams, counts=counts)
        )


def _count_lower_orders(
    shards: ShardCounts, longest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(longest):
        grams, counts = _decode_ngram_counts(row)
        for higher_order, order in pairwise(sorted(shards, reverse=True)):
            grams, counts = _merge_counts(
                (truncate_ngrams(grams, higher_order - order), counts)
            )
            yield pa.record_batch(
                _partition_by_shard(order, shards, grams=grams, counts=counts)
            )


def _aggregate_counts(rows: DataFrame, count: Callable) -> DataFrame:
    return (
        rows.mapInArrow(count, _COUNTS_SCHEMA)
        .groupBy("order", "shard")
        .applyInArrow(_merge_shard_counts, _COUNTS_SCHEMA)
    )


def _merge_shard_counts(
    key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for batch in rows:
        for chunk in chunk_slices(batch["grams"]):
            partial_counts.append(_decode_ngram_counts(batch[chunk]))
            # Merge only once the buffered size has doubled, to avoid frequent re-sorting.
            if sum(len(grams) for grams, _ in partial_counts) >= 2 * len(
                partial_counts[0][0]
            ):
                partial_counts = [_merge_counts(*partial_counts)]
    grams, counts = _merge_counts(*partial_counts)
    list_columns = {
        "grams": _compress_single_list(grams),
        "counts": _compress_single_list(counts),
    }
    yield pa.record_batch(
        {"order": [key[0].as_py()], "shard": [key[1].as_py()]} | list_columns
    )


def _compress_single_list(values: np.ndarray) -> pa.Array:
    return compress_lists(values, lengths_to_offsets([len(values)]))


def _decompress_count_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        grams, counts = _decode_ngram_counts(row)
        offsets = lengths_to_offsets([len(grams)])
        list_columns = {
            "grams": to_list_array(grams, offsets),
            "counts": to_list_array(counts, offsets),
        }
        yield pa.record_batch(
            {"order": row["order"], "shard": row["shard"]} | list_columns
        )


def _broadcast_frequent(counts_df: DataFrame, orders: list[int]) -> Broadcast:
    """Broadcast sorted n-grams and log-odds per order, using the lowest 2^k count cutoff that fits."""
    histogram_df = counts_df.select("counts").mapInArrow(
        _count_bit_lengths, "digits long, grams long"
    )
    min_count, total_grams = 1, 0
    for bit_length, num_grams in sorted(
        histogram_df.groupBy("digits").sum("grams").collect(), reverse=True
    ):
        if (total_grams := total_grams + num_grams) > FREQUENT_GRAMS:
            min_count = 1 << bit_length
            break
    schema = "order long, grams binary, odds binary"
    frequent = counts_df.mapInArrow(
        partial(_compute_frequent_odds, min_count), schema
    ).toArrow()
    by_order = {}
    for order in orders:
        order_rows = frequent.filter(frequent["order"].to_numpy() == order)
        grams, odds = (
            decompress_lists(order_rows[name])[0] for name in ("grams", "odds")
        )
        sort_indices = np.argsort(grams)
        by_order[order] = grams[sort_indices], odds[sort_indices]
    return counts_df.sparkSession.sparkContext.broadcast(by_order)


def _count_bit_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a histogram of the bit lengths of each shard's n-gram counts."""
    for row in _iter_rows(batches):
        histogram = np.bincount(np.frexp(decompress_lists(row["counts"])[0])[1])
        yield pa.record_batch({"digits": np.arange(len(histogram)), "grams": histogram})


def _compute_frequent_odds(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        grams, counts = _decode_ngram_counts(row)
        frequent_grams = grams[counts >= least]
        odds = _log_odds(grams, lengths_to_offsets(counts), frequent_grams)
        list_columns = {
            "grams": _compress_single_list(frequent_grams),
            "odds": _compress_single_list(odds),
        }
        yield pa.record_batch({"order": row["order"]} | list_columns)


def _iter_bundles(batches: Iterator[pa.RecordBatch]) -> Bundles:
    for bundle_id, runs in groupby(
        _iter_key_runs(batches, "bundle"), lambda rows: rows["bundle"][0].as_py()
    ):
        yield bundle_id, Texts.of(pa.concat_arrays([rows["text"] for rows in runs]))


def _build_lookup_requests(
    frequent: FrequentGrams,
    shards: ShardCounts,
    read: Callable[..., Bundles],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    orders = sorted(shards, reverse=True)
    for bundle_id, texts in read(batches):
        grams, _ = count_ngrams(concat_histories(texts), orders[0])
        # A frequent n-gram stays frequent when truncated, so only rare ones carry to lower orders.
        for higher_order, order in pairwise([orders[0], *orders]):
            if order < higher_order:
                grams = distinct(truncate_ngrams(grams, higher_order - order))
            grams = grams[frequent.lacks(order, grams)]
            requests = _partition_by_shard(order, shards, grams=grams)
            yield pa.record_batch(
                {"bundle": np.full(len(requests["shard"]), bundle_id)} | requests
            )


def _resolve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = None
    for rows in _iter_key_runs(batches, "order", "shard"):
        if (key := (rows["order"][0].as_py(), rows["shard"][0].as_py())) != current_key:
            # A shard with no training n-grams has no counts row.
            shard_rows = rows.slice(0, rows["bundle"].null_count)
            grams, counts = _decode_ngram_counts(shard_rows)
            current_key, prefix_sums, rows = (
                key,
                lengths_to_offsets(counts),
                rows.slice(len(shard_rows)),
            )
        for chunk in chunk_slices(rows["grams"]):
            query_grams, lengths = decompress_lists(rows["grams"][chunk])
            odds = compress_lists(
                _log_odds(grams, prefix_sums, query_grams), lengths_to_offsets(lengths)
            )
            keys = {name: rows[name][chunk] for name in ("bundle", "order", "shard")}
            yield pa.record_batch(keys | {"odds": odds})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        offsets = run_offsets(*(batch[name].to_numpy() for name in key))
        yield from (batch[start:end] for start, end in pairwise(offsets.tolist()))


def _log_odds(
    grams: np.ndarray, sums: np.ndarray, query_grams: np.ndarray
) -> np.ndarray:
    """Compute log-odds for `query_grams` from sorted training n-grams and cumulative counts."""
    odds = np.empty((len(query_grams), 8), np.int8)
    low = sums[np.searchsorted(grams, query_grams & ~255)]
    high = sums[np.searchsorted(grams, query_grams | 255, side="right")]
    for bit in reversed(range(8)):
        middle = sums[np.searchsorted(grams, (query_grams >> bit | 1) << bit)]
        is_one = (query_grams >> bit & 1).astype(bool)
        ratio = (high - middle + _PRIOR_COUNT) / (middle - low + _PRIOR_COUNT)
        odds_of_one = np.rint(np.log(ratio) / ODDS_STEP).clip(-127, 127)
        odds[:, 7 - bit] = np.where(is_one, odds_of_one, -odds_of_one)
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return odds.view(np.int64).ravel()
