"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their four- to eight-byte prefixes, which act as stems. A first pass over all
labelled texts selects the most discriminative terms, plus the most frequent ones, which may matter
through interactions. Each gets its own feature; all other terms are hashed into shared buckets,
which also have weights and factors. The model is then trained on all labelled texts by iterative
parameter mixing: copies are trained in parallel on shards of bounded size and then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.llm.arrays import (
    flatten_lists,
    hash_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_group_ids,
    to_struct_array,
)
from streamlearn.llm.factorization import FactorizationMachine, SparseRows
from streamlearn.llm.frames import map_chunks, apply_text_kernel, iter_text_chunks
from streamlearn.llm.scratch import Scratch
from streamlearn.llm.texts import Texts
from streamlearn.operators.lookup import LookupTable

_TERM_BITS = 40
_STEM_BYTES = np.arange(4, 9)
# Letters, digits and all non-ASCII bytes.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
# Feature scale of a term that is uninformative on its own; a clearly discriminative term gets 1.
_MIN_SCALE = 0.2
# Log-likelihood gains at which a term becomes discriminative and reaches full confidence.
_TELLING_GAIN, _SURE_GAIN = 3, 15
# Terms that shift the log-odds by less than this are down-weighted, regardless of confidence.
_STRONG_LOG_ODDS = 3
# A bucket's scale is 0.5 when its most frequent term has this document frequency. Without this
# down-weighting, very rare terms would let the model overfit to the texts that contain them.
_HALF_SCALE_TEXTS = 32
# Maximum number of 64-bit rows in the bitmap of labelled ids, small enough to broadcast.
_BITMAP_ROWS = 1 << 19
# Texts per batch when computing a shard's feature values, to keep intermediate arrays small.
_VALUE_ROWS = 128


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings and model sizes. The sizes bound all data collected or sent to tasks."""

    telling_terms: int = 8192
    common_terms: int = 512
    factors: int = 8
    shard_rows: int = 4096
    mixings: int = 3
    epochs: int = 3
    shared_buckets: int = 1 << 15


@dataclass(frozen=True)
class Features:
    """The selected terms, followed by hash buckets for all other terms, with a scale for each."""

    terms: np.ndarray
    scales: np.ndarray
    buckets: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def of(self, texts: Texts) -> SparseRows:
        return self.scaled(self.counted(texts))

    def counted(self, texts: Texts) -> SparseRows:
        """Map each text's terms to feature indices, with the term counts as values."""
        row_ids, terms, counts = _term_counts(texts)
        feature_ids = self._index.get_indexer(terms).astype(np.int32)
        out_of_vocab = feature_ids < 0
        feature_ids[out_of_vocab] = len(self.terms) + terms[out_of_vocab] % self.buckets
        return SparseRows(
            feature_ids, counts, np.bincount(row_ids, minlength=len(texts))
        )

    def scaled(self, term_counts: SparseRows) -> SparseRows:
        """Apply sublinear term-frequency scaling and normalize each row.

        A row's selected terms and its buckets are normalized separately to an L2 norm below 1, so
        the many rare words of a long text do not outweigh a discriminative term.
        """
        values = self.scales[term_counts.features] * (2 - 1 / term_counts.values)
        group_ids = 2 * lengths_to_group_ids(term_counts.counts) + (
            term_counts.features >= len(self.terms)
        )
        values /= np.sqrt(1 + np.bincount(group_ids, values**2))[group_ids]
        return SparseRows(term_counts.features, values, term_counts.counts)


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
        text: str = "text",
        label: str = "toxic",
    ) -> "ToxicityModel":
        """Train on all rows labelled 0 or 1, with their full text as the only input.

        Null text is treated as empty, and examples are deduplicated by text and label. With no
        valid examples, every score is 0.1.
        """
        examples = examples.where(F.col(label).cast("double").isin(0, 1)).select(
            F.col(label).cast("int").alias("label"),
            F.col(text).cast("string").alias("text"),
        )
        with Scratch(examples.sparkSession, "toxicity") as scratch:
            examples = scratch.table(examples.distinct())
            num_rows, num_toxic = examples.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            features, initial_weights = _select_features(
                examples, num_rows, num_toxic, settings, scratch
            )
            prior = math.log((num_toxic + 0.1) / (num_rows - num_toxic + 0.9))
            machine = FactorizationMachine.untrained(
                initial_weights, prior, settings.factors
            )
            if num_rows:
                num_shards = math.ceil(num_rows / settings.shard_rows)
                shards = scratch.table(_shards(examples, features, num_shards))
                for _ in range(settings.mixings):
                    machine = _train_and_average(
                        shards, features, machine, settings.epochs, num_rows, scratch
                    )
        return cls(features, machine)

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text: str = "text"
    ) -> DataFrame:
        """Add or replace `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

        Text that is null or has no words is scored using only the bias.
        """
        scored = docs.withColumn("score", self._score_of(text))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.3, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, leaving the schema unchanged."""
        return docs.where(self._score_of(text) < threshold)

    def _score_of(self, text: str) -> Column:
        return apply_text_kernel(
            partial(_scores, self.features, self.machine), text, "double"
        )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text` and `toxic` for labelled documents. Conflicting labels resolve to 1."""
    valid_labels = labels.where(F.col("toxic").isin(0, 1))
    label_lookup = LookupTable(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    docs = docs.select("doc_id", "text")
    joined = label_lookup.attach(
        docs
        if label_lookup.is_broadcast
        else _prefilter_labelled(docs, label_lookup.table)
    )
    return joined.where("toxic IS NOT NULL").select("text", "toxic")


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled documents with a bitmap, allowing false positives from hash collisions.

    This keeps the other texts out of the shuffle when the labels are too large to broadcast.
    """
    # Equal ids only hash to the same value if they have the same type.
    id_type = docs.select("doc_id").union(labels.select("doc_id")).schema[0].dataType
    id_hash = F.xxhash64(F.col("doc_id").cast(id_type))
    bitmap_row = F.pmod(F.shiftright(id_hash, 6), _BITMAP_ROWS)
    bit = F.pmod(id_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = labels.groupBy(bitmap_row.alias("row")).agg(F.bit_or(mask).alias("bits"))
    joined = docs.withColumn("row", bitmap_row).join(F.broadcast(bitmap), "row")
    return joined.where(F.bit_get("bits", bit) == 1).select(docs.columns)


def _scores(
    features: Features, machine: FactorizationMachine, texts: Texts
) -> pa.Array:
    return pa.array(machine.probabilities(features.of(texts)))


def _term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and count for each distinct (text, term) pair."""
    valid_utf8 = pa.array(texts.strings(), pa.string())
    lowered = Texts.of(pc.utf8_lower(valid_utf8))
    words = lowered.words(_IS_WORD_BYTE.take(lowered.data))
    stem_idx, word_idx = np.nonzero(words.ends - words.starts > _STEM_BYTES[:, None])
    stems = hash_bytes(
        words.data,
        words.starts[word_idx],
        words.starts[word_idx] + _STEM_BYTES[stem_idx],
    )
    row_ids = lengths_to_group_ids(words.counts)
    terms = (np.concatenate([words.hashes(), stems]) >> 64 - _TERM_BITS).view(np.int64)
    keys, counts = np.unique(
        np.append(row_ids, row_ids[word_idx]) << _TERM_BITS | terms, return_counts=True
    )
    return keys >> _TERM_BITS, keys & (1 << _TERM_BITS) - 1, counts


def _count_document_frequencies(chunk: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
    row_ids, terms, _ = _term_counts(texts)
    keys, counts = np.unique(
        terms << 1 | chunk["label"].to_numpy()[row_ids], return_counts=True
    )
    return pa.record_batch(
        {"term": keys >> 1, "n": counts, "toxic": counts * (keys & 1)}
    )


def _select_features(
    examples: DataFrame,
    rows: int,
    toxic: int,
    settings: ToxicitySettings,
    scratch: Scratch,
) -> tuple[Features, np.ndarray]:
    """Return the features and their initial weights: log-odds ratios scaled by confidence."""
    counts = map_chunks(
        examples, _count_document_frequencies, "term long, n long, toxic long", 2 << 20
    )
    counts = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    doc_freq, toxic_freq = F.col("n"), F.col("toxic")
    baseline = _log_likelihood(F.lit(toxic), F.lit(rows))
    gain = (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(toxic - toxic_freq, rows - doc_freq)
        - baseline
    )
    counts = scratch.table(counts.where(doc_freq > 1)).withColumn("gain", gain)
    discriminative = counts.where(F.col("gain") > _TELLING_GAIN).orderBy(
        F.desc("gain"), "term"
    )
    discriminative = discriminative.limit(settings.telling_terms)
    common = counts.orderBy(F.desc("n"), "term").limit(settings.common_terms)
    vocab = (
        discriminative.union(common)
        .toArrow()
        .to_pandas()
        .drop_duplicates("term")
        .sort_values("term")
    )
    return _build_weighted_features(
        vocab, _bucket_scales(counts, vocab, settings.shared_buckets), rows, toxic
    )


def _bucket_scales(counts: DataFrame, vocab: pd.DataFrame, buckets: int) -> np.ndarray:
    """Compute each bucket's scale from the document frequency of its most frequent term."""
    vocab_df = counts.sparkSession.createDataFrame(
        pa.table({"term": vocab["term"].to_numpy()})
    )
    out_of_vocab = counts.join(F.broadcast(vocab_df), "term", "anti")
    bucket_max = out_of_vocab.groupBy((F.col("term") % buckets).alias("bucket")).agg(
        F.max("n").alias("n")
    )
    bucket_max = bucket_max.toArrow()
    doc_freqs = np.ones(buckets)
    doc_freqs[bucket_max["bucket"].to_numpy()] = bucket_max["n"].to_numpy()
    return doc_freqs / (doc_freqs + _HALF_SCALE_TEXTS)


def _build_weighted_features(
    vocab: pd.DataFrame, bucket_scales: np.ndarray, rows: int, toxic: int
) -> tuple[Features, np.ndarray]:
    base_rate = (toxic + 1) / (rows + 2)
    odds = (vocab["toxic"] + base_rate) / (vocab["n"] - vocab["toxic"] + 1 - base_rate)
    log_odds_ratio = np.log(odds * (1 - base_rate) / base_rate).to_numpy()
    confidence = np.interp(vocab["gain"], [_TELLING_GAIN, _SURE_GAIN], [0, 1])
    confidence *= np.minimum(np.abs(log_odds_ratio) / _STRONG_LOG_ODDS, 1)
    scales = np.append(np.maximum(confidence, _MIN_SCALE), bucket_scales)
    features = Features(vocab["term"].to_numpy(), scales, len(bucket_scales))
    return features, np.append(
        confidence * log_odds_ratio, np.zeros_like(bucket_scales)
    )


def _log_likelihood(toxic: Column, rows: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of `toxic` positives among `rows` examples."""
    return sum(
        F.when(k > 0, k * F.log(k / rows)).otherwise(0.0) for k in (toxic, rows - toxic)
    )


def _shards(examples: DataFrame, features: Features, count: int) -> DataFrame:
    """Return one row per shard, with its examples in a deterministic, content-based order.

    Texts are smaller than their features, and term counts are smaller than the values derived from
    them, so the texts are shuffled and the counts are stored.
    """
    df = examples.withColumn("order", F.xxhash64("text", "label"))
    df = df.repartitionById(count, F.pmod("order", F.lit(count)).cast("int"))
    df = df.sortWithinPartitions("order", "label", "text")
    schema = "examples array<struct<label int, features array<int>, counts array<int>>>"
    return df.mapInArrow(partial(_encode_shard, features), schema)


def _encode_shard(
    features: Features, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_chunk(chunk: pa.RecordBatch, texts: Texts) -> pa.StructArray:
        rows = features.counted(texts)
        return to_struct_array(
            # Copy the labels, since a view would keep the chunk's texts in memory.
            label=chunk["label"].to_numpy().copy(),
            features=to_list_array(rows.features, lengths_to_offsets(rows.counts)),
            counts=to_list_array(
                rows.values.astype(np.int32), lengths_to_offsets(rows.counts)
            ),
        )

    if encoded_chunks := [
        encode_chunk(chunk, texts) for chunk, texts in iter_text_chunks(batches)
    ]:
        examples = pa.concat_arrays(encoded_chunks)
        yield pa.record_batch(
            {"examples": to_list_array(examples, np.array([0, len(examples)]))}
        )


def _decode_shard(features: Features, shard: pa.StructArray) -> SparseRows:
    values = []
    for start in range(0, len(shard), _VALUE_ROWS):
        batch = shard[start : start + _VALUE_ROWS]
        feature_ids, lengths = flatten_lists(batch.field("features"))
        term_counts = SparseRows(
            feature_ids, flatten_lists(batch.field("counts"))[0], lengths
        )
        values.append(features.scaled(term_counts).values.astype(np.float32))
    feature_ids, lengths = flatten_lists(shard.field("features"))
    return SparseRows(feature_ids, np.concatenate(values), lengths)


def _train_and_average(
    shards: DataFrame,
    features: Features,
    machine: FactorizationMachine,
    epochs: int,
    rows: int,
    scratch: Scratch,
) -> FactorizationMachine:
    """Train a copy of the model on each shard and average the copies, weighted by shard size."""
    train_fn = partial(_train_shards, features, machine, epochs)
    shard_weights = shards.mapInArrow(train_fn, "place long, weight double")
    # Materializing the totals frees the shuffle data before the next mixing round adds more.
    totals = scratch.table(
        shard_weights.groupBy("place").agg(F.sum("weight").alias("weight"))
    )
    weights = totals.toArrow().sort_by("place")["weight"].to_numpy()
    return FactorizationMachine(weights.reshape(machine.weights.shape) / rows)


def _train_shards(
    features: Features,
    machine: FactorizationMachine,
    epochs: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard.values for batch in batches for shard in batch["examples"]):
        rows = _decode_shard(features, shard)
        weights = machine.trained(
            rows, shard.field("label").to_numpy(), epochs
        ).weights.ravel()
        yield pa.record_batch(
            {"place": np.arange(len(weights)), "weight": weights * len(rows)}
        )
