"""Tokenization and feature hashing jobs for the text models."""

from pyspark.sql import DataFrame, SparkSession

from streamlearn.functions.text import tokens
from streamlearn.operators.features import term_counts, with_bucket_counts
from streamlearn.operators.quarantine import filter_valid_rows
from streamlearn.operators.records import (
    check_labelled_lines,
    check_labelled_texts,
    check_messages,
)
from streamlearn.operators.vocabulary import (
    compute_bucket_statistics,
    compute_hash_collisions,
)
from streamlearn.plans.inputs import read_message_texts
from streamlearn.plans.runs import create_job, run_stream_to_table
from streamlearn.schemas import RECORD_KEY
from streamlearn.sources.tables import Tables
from streamlearn.streaming.drift import feature_drift
from streamlearn.streaming.retraining import Schedule
from streamlearn.streaming.summaries import bucket_loads


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each unlabelled text into the lowercase tokens used as classifier input."""
    texts = Tables(spark, data_dir).read("unlabelled_texts")
    return texts.select("id", tokens("text").alias("tokens"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each valid labelled line, one row per non-empty hash bucket."""
    lines = filter_valid_rows(
        check_labelled_lines(Tables(spark, data_dir).training_messages.read())
    )
    return term_counts(lines).select(*RECORD_KEY, "bucket_no", "label", "tf")


def featurize_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each live message to a sparse feature vector, using the training featurization."""
    return run_stream_to_table(
        "featurize_message_stream",
        check_messages(Tables(spark, data_dir).input_messages.stream()),
        lambda batch_df: with_bucket_counts(batch_df).select(
            *RECORD_KEY, "bucket_nos", "counts"
        ),
    )


def bucket_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bucket training statistics; the standard deviation scales the regularization."""
    validated_df = check_labelled_texts(
        Tables(spark, data_dir).read("labelled_texts"), classes=2
    )
    return compute_bucket_statistics(filter_valid_rows(validated_df))


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hash collisions in the live vocabulary for three candidate numbers of buckets."""
    return compute_hash_collisions(
        read_message_texts(Tables(spark, data_dir)), widths=(1000, 1 << 14, 1 << 18)
    )


def bucket_load_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per bucket on the live stream, using constant space."""
    job = create_job(spark, "bucket_load_estimate")
    load_summary = bucket_loads()
    texts = filter_valid_rows(
        check_messages(Tables(spark, data_dir).input_messages.stream())
    )
    load_summary.start(texts.select("topic", "words"), job).awaitTermination()
    return load_summary.read(job)


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-round drift of the live token distribution relative to the labelled texts."""
    tables = Tables(spark, data_dir)
    job = create_job(spark, "live_feature_drift")
    training_df = filter_valid_rows(
        check_labelled_texts(tables.read("labelled_texts"), classes=2)
    )
    drift_summary = feature_drift(
        training_df, job.folder / "baseline", Schedule().round_seconds
    )
    drift_summary.start(
        filter_valid_rows(check_messages(tables.input_messages.stream())), job
    ).awaitTermination()
    return drift_summary.read(job)
