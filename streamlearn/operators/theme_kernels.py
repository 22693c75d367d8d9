"""Executor-side variational inference for LDA (Hoffman et al., 2010) on batches of documents.

`affinities` is the theme-by-bucket weight matrix, exp(E[log beta]) in the paper. A document's
`gamma` is its expected token count per theme plus the prior. This module is pickled by value and
sent to the executors, so it must not import anything else from the package.
"""

import numpy as np
import pyarrow as pa

# Use a uniform prior. With a sparse prior, all short documents collapse onto a single theme.
_PRIOR = 1.0
# A document has converged once the mean absolute change in its gamma is at most this value.
_TOLERANCE = 1e-3
_EPSILON = 1e-100
# Buckets are stored in padded chunks of this width, so documents of any length can share an array.
_CHUNK_WIDTH = 8
# Approximate number of affinity values per group of documents processed together.
_NUMBERS_AT_ONCE = 1 << 21
_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) via the asymptotic series at x + 6 and six paired recurrence terms."""
    shifted, pair_product = x + 6, x * (x + 5)
    inv_square = 1 / (shifted * shifted)
    series = np.zeros_like(x)
    for coef in _DIGAMMA_SERIES:
        series += coef
        series *= inv_square
    series -= 0.5 / shifted + (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Adjust to match the digamma function in `pyspark.ml`, which is lower by at most 3e-9.
    inv_square = 1 / np.square(x + np.maximum(49 - np.floor(x), 0))
    return shifted * np.exp(
        series - inv_square * inv_square * (1 / 60 - inv_square / 126)
    )


def theme_counts(
    block: pa.RecordBatch, affinities: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the expected token count per theme and bucket.

    Adjacent rows with the same `text_no` are duplicates. `starts` holds the initial gamma for
    each `task`.
    """
    _, first_indices, sample_counts = np.unique(
        block["text_no"], return_index=True, return_counts=True
    )
    docs = block.take(first_indices)
    totals = np.zeros_like(affinities)
    for row_ids, chunks_per_doc, buckets, counts in _split_into_chunks(
        docs["indices"], docs["values"], len(totals)
    ):
        chunk_affinities = affinities.take(buckets, axis=1)
        gamma = _iterate_until_converged(
            chunk_affinities, counts, chunks_per_doc, starts[block["task"][0].as_py()]
        )
        weights = exp_digamma(gamma).repeat(chunks_per_doc, axis=1)
        ratios = _compute_count_ratios(
            chunk_affinities, counts, weights
        ) * sample_counts[row_ids].repeat(chunks_per_doc)
        for total, weight in zip(totals, weights):
            total += np.bincount(buckets.ravel(), (ratios * weight).ravel(), len(total))
    return totals * affinities


def infer_mixtures(
    indices: pa.ListArray,
    values: pa.ListArray,
    affinities: np.ndarray,
    start: np.ndarray,
) -> pa.ListArray:
    """Infer each document's theme distribution from its bucket counts. Empty ones get zeros."""
    mixtures = np.zeros((len(indices), len(start)))
    for row_ids, chunks_per_doc, buckets, counts in _split_into_chunks(
        indices, values, len(start)
    ):
        gamma = _iterate_until_converged(
            affinities.take(buckets, axis=1), counts, chunks_per_doc, start
        )
        mixtures[row_ids] = (gamma / gamma.sum(axis=0)).T
    offsets = np.arange(0, mixtures.size + 1, len(start), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, mixtures.ravel())


def _split_into_chunks(indices: pa.ListArray, values: pa.ListArray, themes: int):
    """Yield (row indices, chunks per document, buckets, counts) per group of non-empty documents.

    The bucket and count arrays have one column per zero-padded chunk.
    """
    lengths = indices.value_lengths().to_numpy()
    non_empty_ids = np.flatnonzero(lengths)
    num_chunks = -(-lengths // _CHUNK_WIDTH)
    group_ids = (
        np.cumsum(num_chunks[non_empty_ids]) * _CHUNK_WIDTH * themes // _NUMBERS_AT_ONCE
    )
    for row_ids in filter(
        len, np.split(non_empty_ids, np.flatnonzero(np.diff(group_ids)) + 1)
    ):
        chunks_per_doc, doc_lengths = num_chunks[row_ids], lengths[row_ids]
        padding = chunks_per_doc * _CHUNK_WIDTH - doc_lengths
        positions = np.arange(doc_lengths.sum()) + (
            np.cumsum(padding) - padding
        ).repeat(doc_lengths)
        buckets, counts = (
            np.zeros((chunks_per_doc.sum(), _CHUNK_WIDTH), dtype)
            for dtype in (np.intp, float)
        )
        buckets.ravel()[positions] = (
            indices[row_ids[0] : row_ids[-1] + 1].flatten().to_numpy()
        )
        counts.ravel()[positions] = (
            values[row_ids[0] : row_ids[-1] + 1].flatten().to_numpy()
        )
        yield row_ids, chunks_per_doc, buckets.T.copy(), counts.T.copy()


def _compute_count_ratios(
    chunk_affinities: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return counts / (np.einsum("tws,ts->ws", chunk_affinities, weights) + _EPSILON)


def _iterate_until_converged(
    chunk_affinities: np.ndarray,
    counts: np.ndarray,
    chunks_per_doc: np.ndarray,
    start: np.ndarray,
):
    """Return gamma by theme and document, taken at the iteration where each document converges."""
    gamma = np.tile(start[:, None], len(chunks_per_doc))
    final_gamma = np.empty((len(start), len(chunks_per_doc)))
    doc_ids = np.arange(len(chunks_per_doc))
    is_active = np.ones(len(chunks_per_doc), bool)
    while len(doc_ids):
        gamma_indices = (
            np.arange(gamma.size).reshape(gamma.shape).repeat(chunks_per_doc, axis=1)
        )
        # Dropping converged documents costs as much as an iteration, so wait until there are enough.
        compaction_threshold = 0.75 * chunks_per_doc.sum()
        while chunks_per_doc @ is_active > compaction_threshold:
            prev_gamma, weights = gamma, exp_digamma(gamma)
            sums = np.einsum(
                "tws,ws->ts",
                chunk_affinities,
                _compute_count_ratios(
                    chunk_affinities, counts, weights.take(gamma_indices)
                ),
            )
            sums = np.bincount(gamma_indices.ravel(), sums.ravel()).reshape(
                weights.shape
            )
            gamma = weights * sums + _PRIOR
            exceeds_tolerance = np.abs(gamma - prev_gamma).sum(
                axis=0
            ) > _TOLERANCE * len(start)
            if len(converged := np.flatnonzero(is_active & ~exceeds_tolerance)):
                final_gamma[:, doc_ids[converged]], is_active[converged] = (
                    gamma[:, converged],
                    False,
                )
        chunk_mask = is_active.repeat(chunks_per_doc)
        chunk_affinities = chunk_affinities.compress(chunk_mask, axis=2)
        counts = counts.compress(chunk_mask, axis=1)
        gamma = gamma.compress(is_active, axis=1)
        chunks_per_doc = chunks_per_doc[is_active]
        doc_ids = doc_ids[is_active]
        is_active = is_active[is_active]
    return final_gamma
