"""Per-task caching for byte-level BPE tokenizers, so each distinct word is encoded only once.

Their pre-tokenization pattern always splits at a space that is not followed by whitespace, and
processes the two sides independently. Texts can therefore be split there into *segments*, few of
which are distinct, without changing any token ids. The same holds on both sides of a newline not
followed by whitespace, and between a letter and a punctuation mark.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from streamlearn.llm.texts import Texts

# Large enough to amortize re-indexing the cached segments for each chunk.
CHUNK_BYTES = 2 << 20
# Cache limit per task. Once it is reached, new segments are encoded once per chunk.
CACHE_BYTES = 12 << 20

# Words are split from these characters, so special tokens must not contain them.
PUNCTUATION = ",.:;!?"

# Concatenated token ids, and offsets: the start of each text, followed by the total id count.
Encoded = tuple[np.ndarray, np.ndarray]

# The leading bytes of all UTF-8 whitespace characters and of special tokens.
_MERGES_WITH_SPACE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)


class SegmentCache:
    """A per-task cache of token ids by segment, for a single tokenizer."""

    def __init__(self):
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: Texts, encode_fn: Callable[[Texts], Encoded]) -> Encoded:
        """Return the same result as `encode_fn(texts)`, but encode only the uncached segments."""
        segments = _split_segments(texts)
        # Dictionary values are ordered by first occurrence, so the cached segments come first.
        dict_array = pa.concat_arrays(
            [self._known, segments.to_arrow(pa.binary())]
        ).dictionary_encode()
        new_ids, offsets = encode_fn(
            Texts.of(dict_array.dictionary[len(self._known) :])
        )
        ids = pa.concat_arrays(
            [self._known_ids, pa.LargeListArray.from_arrays(offsets, new_ids)]
        )
        ids_by_segment = ids.take(dict_array.indices[len(self._known) :])
        if dict_array.dictionary.nbytes <= CACHE_BYTES:
            self._known, self._known_ids = dict_array.dictionary, ids
        first_segments = np.searchsorted(segments.offsets, texts.offsets)
        return (
            ids_by_segment.values.to_numpy(),
            ids_by_segment.offsets.to_numpy()[first_segments],
        )


def merge_segments_at_spaces(segments: Texts) -> Texts:
    """Merge each space-prefixed word into the previous segment without changing the token ids."""
    candidates = np.flatnonzero(segments.lengths[1:] > 1) + 1
    first_byte, second_byte = (
        segments.data[segments.offsets[candidates] + n] for n in range(2)
    )
    merge_indices = candidates[
        (first_byte == ord(" ")) & ~_MERGES_WITH_SPACE[second_byte]
    ]
    return Texts(segments.data, np.delete(segments.offsets, merge_indices))


def _split_segments(texts: Texts) -> Texts:
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        ~(
            _MERGES_WITH_SPACE.take(data[1:].take(separators))
            | is_boundary[1:].take(separators)
        )
    ]
    is_boundary[separators] = True
    is_boundary[separators[data.take(separators) == ord("\n")] + 1] = True
    is_letter = (data[:-1] | np.uint8(32)) - np.uint8(ord("a")) < 26
    for punct_byte in PUNCTUATION.encode():
        is_boundary[1:-1] |= is_letter & (data[1:] == punct_byte)
    return Texts(data, np.flatnonzero(is_boundary))
