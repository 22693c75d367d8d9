"""Recompression (Jez, 2015): each round replaces runs and pairs of symbols with new symbols.

A new symbol's name is a hash of its children. A hash of the name and the round determines whether
the symbol is a left or right pair element. All tasks thus agree on names without a shared dictionary.

Identical passages parse identically except near their boundaries. To track this, each symbol stores
its *context*: the range of words its creation depends on. The symbols whose contexts lie within a
window depend only on that window's words, so identical windows select the same *anchor*.
"""

from typing import NamedTuple

import numpy as np

from streamlearn.llm.arrays import GOLDEN_RATIO_64, MIX_MULTIPLIERS, mix64, run_offsets

ROUNDS = 5
# Symbols use about 200 bytes per word, so very long texts are parsed in slices of this many windows.
WINDOWS_PER_SLICE = 1 << 16

# Anchor priority layout, from high bits to low: capped length, name bits, position.
_POSITION_BITS = 34
_NAME_BITS = 22
_MAX_LENGTH = 255


class Symbols(NamedTuple):
    """Parallel arrays where symbol `i` spans words `start[i]:end[i]` with context `low[i]:high[i]`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))


def compute_window_anchors(
    words: np.ndarray, width: int, windows_per_slice: int = WINDOWS_PER_SLICE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's name and start index for the `width`-word window at each position.

    `words` holds word hashes. The anchor is a symbol spanning at least a sixth of the window, or
    the longest symbol if none does. Ties are broken by name, so adjacent windows usually agree.
    Texts can be concatenated or sliced, since a window only uses contexts that lie within it.
    """
    names = np.empty_like(words)
    positions = np.empty(len(words), np.int64)
    for start in range(0, len(words), windows_per_slice):
        end = start + windows_per_slice
        slice_names, slice_positions = _select_anchors(
            words[start : end + width - 1], width
        )
        names[start:end], positions[start:end] = (
            slice_names[:windows_per_slice],
            start + slice_positions[:windows_per_slice],
        )
    return names, positions


def _select_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    symbols = _build_symbols(words)
    symbols = symbols.take(np.flatnonzero(symbols.high - symbols.low <= width))
    length_cap = min(max(2, round(width / 6)), _MAX_LENGTH)
    length = np.minimum(symbols.end - symbols.start, length_cap).astype(np.uint64)
    score = length << _NAME_BITS | symbols.name & ((1 << _NAME_BITS) - 1)
    # Symbols are ordered by step, then left to right, so identical windows break ties the same way.
    priority = score << _POSITION_BITS | np.arange(len(score), dtype=np.uint64)
    max_priority = _max_over_ranges(
        np.maximum(symbols.high - width, 0), symbols.low, priority, len(words)
    )
    anchor_idx = (max_priority & ((1 << _POSITION_BITS) - 1)).view(np.int64)
    return symbols.name[anchor_idx], symbols.start[anchor_idx]


def _build_symbols(words: np.ndarray) -> Symbols:
    """Return the words and the symbols from all rounds, each with its context at creation time."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    all_symbols = [level]
    for salt in mix64(np.arange(ROUNDS, dtype=np.uint64)):
        level, runs = _compress_runs(level, words)
        level, pairs = _compress_pairs(level, salt)
        all_symbols += [runs, pairs]
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each maximal run of a repeated symbol. Return the new level and its new symbols."""
    # One word of context usually proves that a neighbour is a different symbol, however it was parsed.
    first = words.take(level.start)
    last = words.take(level.end - 1)
    extended = level._replace(
        low=np.minimum(level.low, level.start - 1),
        high=np.maximum(level.high, level.end + 1),
    )
    _extend_contexts(extended, np.flatnonzero(last[1:] == last[:-1]) + 1, level, -1)
    _extend_contexts(extended, np.flatnonzero(first[1:] == first[:-1]), level, 1)

    offsets = run_offsets(level.name)
    counts = np.diff(offsets)
    runs = np.flatnonzero(counts > 1)
    merged = extended.take(offsets[:-1])
    merged.name[runs] = mix64(
        merged.name[runs] * MIX_MULTIPLIERS[0] + counts[runs].view(np.uint64)
    )
    merged.end[runs] = level.end[offsets[runs + 1] - 1]
    repeats = np.flatnonzero(level.name[1:] == level.name[:-1]) + 1
    run_idx = np.repeat(runs, counts[runs] - 1)
    np.minimum.at(merged.low, run_idx, extended.low[repeats])
    np.maximum.at(merged.high, run_idx, extended.high[repeats])
    return merged, merged.take(runs)


def _compress_pairs(level: Symbols, salt: np.uint64) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right symbol pair. Return the new level and its new symbols."""
    is_left = ((level.name ^ salt) * MIX_MULTIPLIERS[1]).view(np.int64) < 0
    # Merging depends on the next symbol for a left symbol, and on the previous one for a right symbol.
    neighbour = np.arange(-1, len(is_left) - 1) + 2 * is_left
    level = level._replace(
        low=np.minimum(level.low, level.low.take(neighbour, mode="clip")),
        high=np.maximum(level.high, level.high.take(neighbour, mode="clip")),
    )
    is_second = np.concatenate([[False], is_left[:-1] > is_left[1:]])
    second_idx = np.flatnonzero(is_second)
    pairs = second_idx - 1 - np.arange(len(second_idx))
    merged = level.take(np.flatnonzero(~is_second))
    merged.name[pairs] = mix64(
        merged.name[pairs] * GOLDEN_RATIO_64 + level.name[second_idx]
    )
    merged.end[pairs] = level.end[second_idx]
    return merged, merged.take(pairs)


def _extend_contexts(
    symbols: Symbols, indices: np.ndarray, neighbours: Symbols, offset: int
) -> None:
    """Extend the contexts at `indices` in place to include those of the neighbours at `offset`."""
    symbols.low[indices] = np.minimum(
        symbols.low[indices], neighbours.low[indices + offset]
    )
    symbols.high[indices] = np.maximum(
        symbols.high[indices], neighbours.high[indices + offset]
    )


def _max_over_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each position, return the maximum value whose inclusive range `[first, last]` covers it."""
    non_empty = np.flatnonzero(first <= last)
    first = first[non_empty]
    last = last[non_empty]
    values = values[non_empty]
    # Reverse sparse table: cover each range with two power-of-two intervals, then push maxima down.
    power = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    table = np.zeros((power.max(initial=0) + 1, size), np.uint64)
    np.maximum.at(table.ravel(), power * size + first, values)
    np.maximum.at(table.ravel(), power * size + last + 1 - (1 << power), values)
    for row in reversed(range(len(table) - 1)):
        children = table[row]
        parents = table[row + 1]
        half = 1 << row
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return table[0]
