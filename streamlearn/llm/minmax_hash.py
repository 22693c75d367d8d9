"""Shingling, min-max hashing (Ji et al., 2013) and exact Jaccard matching within a single task.

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and likewise the same maximum. Keeping both gives two hash values per pass over the
shingles and, since the two are slightly negatively correlated, a lower-variance estimate.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from streamlearn.llm.arrays import (
    hash_sequences,
    mix64,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    run_offsets,
)
from streamlearn.llm.texts import Texts

# Shingles in more than this fraction of the sets are counted by a matrix product, not pair by pair.
_COMMON_FRACTION = 1 / 32
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and LSH banding parameters for near-duplicate detection.

    A text's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing and
    splitting on ASCII whitespace. A shorter text forms one shingle; a text with no words has none.
    Two sets match if their Jaccard similarity is at least `threshold`. `miss_rate` is the target
    false negative rate: the probability that a pair exactly at the threshold shares no band.
    More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def band_rows(self) -> int:
        """Most rows per band (1 to 8) with a collision probability of 25% or more at the threshold."""
        return max((n for n in range(1, 9) if self.threshold**n >= 0.25), default=1)

    @property
    def bands(self) -> int:
        """Number of LSH bands. Always even: half use min hashes and half use max hashes."""
        collision_prob = min(self.threshold**self.band_rows, 1 - self.miss_rate)
        return 2 * math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob) / 2)

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingles as a sorted array of 64-bit hashes."""
        words = texts.lowered().words()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = hash_sequences(
            words.hashes(), starts, starts + np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = run_offsets(shingles, lengths_to_group_ids(counts))[:-1]
        return np.split(
            shingles[distinct_idx], np.searchsorted(distinct_idx, offsets[1:-1])
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one signature column per set: every permutation's min hash, then every max hash.

        `shingles` holds the concatenated sets, which begin at `starts` and must be non-empty.
        """
        num_perm = self.bands // 2 * self.band_rows
        seeds = (
            mix64(np.arange(2 * num_perm, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        shingles = shingles.astype(np.uint32)
        min_hashes, max_hashes = np.empty((2, num_perm, len(starts)), np.uint32)
        for row, (xor_mask, multiplier) in enumerate(seeds):
            permuted = (shingles ^ xor_mask) * (multiplier | 1)
            np.minimum.reduceat(permuted, starts, out=min_hashes[row])
            np.maximum.reduceat(permuted, starts, out=max_hashes[row])
        return np.concatenate([min_hashes, max_hashes])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band together with its index."""
        keys = mix64(np.arange(self.bands, dtype=np.uint64))[:, None]
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[row :: self.band_rows])
        return keys.T

    def first_linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the lowest index in each set's connected component of exact Jaccard matches."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        sizes = np.fromiter(map(len, sets), np.int64)
        adjacency = np.eye(len(sets), dtype=bool)
        for row, intersection in enumerate(_count_intersections(sets, sizes)):
            intersection = intersection.astype(np.int64)
            union = sizes[row] + sizes - intersection
            meets_threshold = (
                threshold.denominator * intersection >= threshold.numerator * union
            )
            adjacency[row] |= meets_threshold & (intersection > 0)
        return _find_component_roots(adjacency)


def _count_intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = lengths_to_group_ids(sizes)[order]
    offsets = run_offsets(shingles[order])
    doc_freq = np.diff(offsets)
    is_common = doc_freq > max(1, _COMMON_FRACTION * len(sets))

    intersections = np.zeros((len(sets), len(sets)), np.int32)
    rare_idx = np.flatnonzero((doc_freq > 1) > is_common)
    left = concat_ranges(offsets[rare_idx], doc_freq[rare_idx] - 1)
    end = np.repeat(offsets[rare_idx + 1], doc_freq[rare_idx] - 1)
    right = left + 1
    while len(left):
        np.add.at(
            intersections.ravel(),
            set_ids[left] * len(sets) + set_ids[right],
            np.int32(1),
        )
        has_next = right + 1 < end
        left = left[has_next]
        end = end[has_next]
        right = right[has_next] + 1
    intersections += intersections.T

    common_idx = np.flatnonzero(is_common)
    for chunk in np.array_split(
        common_idx, 1 + len(common_idx) * len(sets) // _MATRIX_CELLS
    ):
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[
            lengths_to_group_ids(doc_freq[chunk]),
            set_ids[concat_ranges(offsets[chunk], doc_freq[chunk])],
        ] = 1
        np.add(
            intersections, incidence.T @ incidence, out=intersections, casting="unsafe"
        )
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
