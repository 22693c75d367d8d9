"""Language model scoring with online logistic context mixing (based on Mahoney, 2005).

Text is predicted bit by bit in three stages:

1. **Predictors.** Each uses exact counts of how often a byte followed its context in the training
   data. An unseen context gives even odds.
2. **Mixer.** Computes a weighted sum of the predictors' log-odds. A gate selects the weights by bit
   position and by whether the previous byte is part of a word. They are updated by gradient descent.
3. **Calibration.** An adaptive probability map replaces the mixed log-odds with the observed rate
   at which such predictions were correct.

The mixer and the map are updated online after each block and reset for every text. Each score is
therefore a true probability and is independent of the other texts processed by the same task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from streamlearn.llm.arrays import KeyIndex, lengths_to_offsets
from streamlearn.llm.bundles import bundle_rows, deserialize_bundle, texts_in
from streamlearn.llm.context_counts import (
    BUNDLE_BYTES,
    ODDS_STEP,
    ContextCounts,
    FrequentGrams,
    distinct,
    count_ngrams,
    extract_ngrams,
    concat_histories,
    truncate_ngrams,
)
from streamlearn.llm.frames import temp_column_name, with_struct_fields
from streamlearn.llm.texts import Texts
from streamlearn.storage.locations import checkpoint_to_shared_folder

_BLOCK_BYTES = 256
_TEXTS_PER_BATCH = 32
_NUM_GATES = 2
_LEARNING_RATE = 0.0012
# Number of probability map bins on each side of even odds, and the bin width in log-odds.
_MAP_HALF_WIDTH = 48
_MAP_STEP = 0.25
_MAP_PRIOR_COUNT = 256
_IS_WORD_BYTE = np.array(
    [chr(byte).isalpha() or byte >= 0x80 for byte in range(256)], np.float32
)


@dataclass(frozen=True)
class Predictor:
    """Predicts a byte from the previous `order` bytes (at most 7).

    `weight` is its initial mixer weight for each text.
    """

    order: int
    weight: float


PREDICTORS = (
    Predictor(order=1, weight=0.05),
    Predictor(order=2, weight=0.15),
    Predictor(order=3, weight=0.3),
    Predictor(order=4, weight=0.35),
    Predictor(order=6, weight=0.2),
)


@dataclass(frozen=True)
class ContextMixer:
    """A fitted context mixing model. Its counts table grows with the training corpus."""

    predictors: tuple[Predictor, ...]
    counts: ContextCounts

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        predictors: tuple[Predictor, ...] = PREDICTORS,
        text: str = "text",
    ) -> "ContextMixer":
        """Count n-grams in all full texts, treating null as empty. With no rows, odds are even."""
        texts = docs.select(F.col(text).cast("string").alias("text"))
        orders = sorted({predictor.order for predictor in predictors})
        return cls(predictors, ContextCounts.of(texts, orders))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace `score` (the text's log10 probability) and `bits_per_byte`.

        Both are computed on the ASCII-lowercased text plus an end marker, which counts as one byte.
        Null text is treated as empty.
        """
        string_col = temp_column_name()
        scores_col = temp_column_name()
        if (text, "string") not in docs.dtypes:
            return self.score(
                docs.withColumn(string_col, F.col(text).cast("string")), string_col
            ).drop(string_col)
        rows = docs.select(F.struct("*").alias("row"))
        # Checkpoint so that both passes, rare n-gram lookup and scoring, read the same bundles.
        bundles_df = checkpoint_to_shared_folder(bundle_rows(rows, text, BUNDLE_BYTES))
        responses_df = self.counts.rare_odds(bundles_df, partial(texts_in, text))
        schema = StructType([rows.schema["row"]])
        schema.add("score", "double").add("bits_per_byte", "double")
        predictors = self.predictors
        frequent = self.counts.frequent

        def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_bundle(
                predictors,
                frequent,
                text,
                deserialize_bundle(bundle["content"][0]),
                responses,
            )

        cogrouped = bundles_df.groupBy("bundle").cogroup(responses_df.groupBy("bundle"))
        scores = F.struct("score", "bits_per_byte").alias(scores_col)
        scored_df = cogrouped.applyInArrow(score_bundle, schema).select("row.*", scores)
        return with_struct_fields(scored_df, F.col(scores_col)).drop(scores_col)


class _ContextMixingModel:
    """Predicts the bytes in `histories`. `get_odds` maps an order's sorted n-grams to log-odds."""

    def __init__(
        self,
        predictors: tuple[Predictor, ...],
        histories: np.ndarray,
        get_odds: Callable[[int, np.ndarray], np.ndarray],
    ):
        self._predictors = predictors
        self._histories = histories
        self._longest = max(predictor.order for predictor in predictors)
        grams, _ = count_ngrams(histories, self._longest)
        self._odds = self._odds_table(grams, self._longest, get_odds)
        self._places = KeyIndex(grams)

    def _odds_table(
        self, grams: np.ndarray, order: int, get_odds: Callable
    ) -> np.ndarray:
        """Build (n-gram, predictor) log-odds up to `order`, deduplicating lower-order lookups."""
        if lower_orders := [
            predictor.order for predictor in self._predictors if predictor.order < order
        ]:
            truncated_grams = truncate_ngrams(grams, order - max(lower_orders))
            unique_grams = distinct(truncated_grams)
            indices = KeyIndex(unique_grams).of(truncated_grams)
            table = self._odds_table(unique_grams, max(lower_orders), get_odds).take(
                indices, axis=0
            )
        else:
            table = np.empty((len(grams), len(self._predictors)), np.int64)
        for i, predictor in enumerate(self._predictors):
            if predictor.order == order:
                table[:, i] = get_odds(order, grams)
        return table

    def code_lengths(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute code lengths in bits, block by block, for a batch of texts sorted longest first."""
        mixer = _Mixer(self._predictors, len(starts))
        probability_map = _ProbabilityMap(len(starts))
        bits = np.zeros(len(starts))
        for block_start in range(0, lengths[0], _BLOCK_BYTES):
            num_active = np.count_nonzero(lengths > block_start)
            positions = np.arange(block_start, block_start + _BLOCK_BYTES)
            in_text = positions < lengths[:num_active, None]
            block = self._histories[starts[:num_active, None] + positions * in_text]
            in_word = _IS_WORD_BYTE.take(block.view(np.uint8)[:, 6::8])
            gates = np.stack([in_word, 1 - in_word]) * in_text
            logits = mixer.mix_and_learn(self._inputs(block), gates)
            bits[:num_active] += probability_map.code_and_learn(
                logits, 8 * in_text.sum(axis=1)
            )
        return bits

    def _inputs(self, block: np.ndarray) -> np.ndarray:
        """Return quantized log-odds of the observed bits, with axes (text, bit, predictor, byte)."""
        indices = self._places.of(extract_ngrams(block.ravel(), self._longest))
        packed_odds = self._odds.take(indices.reshape(block.shape), axis=0, mode="clip")
        odds = packed_odds.view(np.int8).mT.astype(np.float32, order="C")
        return odds.reshape(len(block), -1, 8, _BLOCK_BYTES).swapaxes(1, 2)


class _Mixer:
    """A gated logistic mixer with one weight vector per text, bit position and gate."""

    def __init__(self, predictors: tuple[Predictor, ...], texts: int):
        initial_weights = np.float32(
            [predictor.weight * ODDS_STEP for predictor in predictors]
        )
        self._weights = np.tile(initial_weights, (texts, 8, _NUM_GATES, 1))

    def mix_and_learn(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        weights = self._weights[: len(inputs)]
        gates = gates[:, :, None]
        by_gate = np.empty((_NUM_GATES, len(inputs), 8, _BLOCK_BYTES), np.float32)
        by_bit = by_gate.transpose(1, 2, 0, 3)
        max_logit = np.float32(_MAP_HALF_WIDTH * _MAP_STEP)
        np.matmul(weights, inputs, out=by_bit)
        by_gate *= gates
        logits = np.add(*by_gate)
        steps = np.exp(logits.clip(-max_logit, max_logit, out=logits))
        steps += 1
        np.divide(_LEARNING_RATE * ODDS_STEP**2, steps, out=steps)
        np.multiply(steps, gates, out=by_gate)
        weights += by_bit @ inputs.mT
        return logits


class _ProbabilityMap:
    """A per-text histogram of the log-odds assigned to the observed bits."""

    def __init__(self, texts: int):
        odds = np.arange(-_MAP_HALF_WIDTH, _MAP_HALF_WIDTH + 1) * _MAP_STEP
        self._counts = np.tile(_MAP_PRIOR_COUNT / (1 + np.exp(-odds)), (texts, 1))
        self._middles = (np.arange(texts) * len(odds) + _MAP_HALF_WIDTH).astype(
            np.float32
        )

    def code_and_learn(
        self, logits: np.ndarray, num_valid_bits: np.ndarray
    ) -> np.ndarray:
        counts = self._counts[: len(logits)]
        bins = logits * (1 / _MAP_STEP)
        np.rint(bins, out=bins)
        bins += self._middles[: len(logits), None, None]
        block_counts = np.bincount(bins.astype(np.int32).ravel(), minlength=counts.size)
        block_counts = block_counts.reshape(counts.shape)
        # Exclude padding, which is masked by both gates and so falls in the even-odds bin.
        block_counts[:, _MAP_HALF_WIDTH] -= logits[0].size - num_valid_bits
        # Incorrect predictions are counted in the bin with the opposite sign.
        bits = (block_counts * np.log2(1 + counts[:, ::-1] / counts)).sum(axis=1)
        counts += block_counts
        return bits


def _score_bundle(
    predictors: tuple[Predictor, ...],
    frequent: FrequentGrams,
    text: str,
    rows: pa.StructArray,
    responses: pa.Table,
) -> pa.Table:
    texts = Texts.of(rows.field(text))
    lengths = texts.lengths + 1
    bits = np.empty(len(texts))
    histories = concat_histories(texts)
    starts = lengths_to_offsets(lengths)
    model = _ContextMixingModel(
        predictors, histories, partial(frequent.odds, responses)
    )
    longest_first = np.argsort(-lengths)
    for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch_indices = longest_first[batch_start : batch_start + _TEXTS_PER_BATCH]
        bits[batch_indices] = model.code_lengths(
            starts[batch_indices], lengths[batch_indices]
        )
    scores = {"score": -bits * math.log10(2), "bits_per_byte": bits / lengths}
    return pa.table({"row": rows} | scores)
