"""Predefined jobs that each apply one operator to a full corpus table and report per-row results.

When an operator's output is as large as the corpus, the job reports its SHA-256 instead, so that
two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamlearn.llm import bpe
from streamlearn.llm.context_mixing import ContextMixer
from streamlearn.llm.minmax_hash import SimilaritySettings
from streamlearn.llm.near_duplicates import find_near_duplicates
from streamlearn.llm.packing import TextTokenizer, pack
from streamlearn.llm.repeats import remove_repeats
from streamlearn.llm.search import VectorIndex
from streamlearn.llm.secrets import BASE_RULES, find_secrets
from streamlearn.llm.tables import read_documents, read_labels, read_table
from streamlearn.llm.toxicity import ToxicityModel, labelled_texts
from streamlearn.llm.unigrams import UnigramModel

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding.

    Components are first quantized to `floor(64 * x)`, so that scores are exact integers.
    """

    def quantize(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantize))
    return VectorIndex.build(vectors).top_k(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    settings = SimilaritySettings(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_documents(spark, data_dir), settings)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word passages that occur more than once and report on the remaining text."""
    single_spaced = F.regexp_replace("kept_text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeats(read_documents(spark, data_dir), width=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(F.trim(single_spaced)).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with a count per pattern-based kind in `BASE_RULES`."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding a quarter out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    train_labels = read_labels(spark, data_dir).filter(~_is_toxicity_holdout())
    scored_docs = fit_toxicity(docs, train_labels).score(docs)
    return scored_docs.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on all labelled documents."""
    return ToxicityModel.fit(labelled_texts(docs, labels))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with a multilingual BPE vocabulary, then decode the token IDs."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.btrim(F.to_json("ids"), F.lit("[]"))).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a context-mixing model and a unigram baseline.

    A fifth of the documents is held out of training for both models.
    """
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, folds=5))
    train_docs = docs.filter("NOT held_out")
    unigram_model = UnigramModel.fit(train_docs)
    return unigram_model.score(ContextMixer.fit(train_docs).score(docs)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into training sequences of at most 1024 tokens, omitting the token IDs."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build sequences with `pack`. Each holds a single document segment, so all offsets are 0."""
    segments = pack(docs, TextTokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir)))
    return segments.selectExpr(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "0L AS offset", "bucket", "batch_id", "ids"),
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the local path of a vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a document to `fold`. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, folds=4)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
