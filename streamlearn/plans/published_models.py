"""Jobs that serve and monitor the classifiers published in `model_log` and `model_weights`."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.operators.monitoring import (
    confusion_counts,
    disagreement,
    run_report_for_all_versions,
    ranking_quality,
    score_quantiles,
    get_top_weighted_buckets,
)
from streamlearn.operators.records import decode_records
from streamlearn.operators.scoring import score_texts
from streamlearn.plans.inputs import read_message_texts, read_binary_labelled_lines
from streamlearn.plans.runs import create_job
from streamlearn.sources.tables import Tables
from streamlearn.storage.locations import create_run_folder
from streamlearn.storage.scores import ScoreTable
from streamlearn.streaming.retraining import Schedule
from streamlearn.streaming.serving import serve_registry
from streamlearn.streaming.summaries import prediction_rates, sender_scores


def score_by_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled texts with the latest published model."""
    tables = Tables(spark, data_dir)
    texts = tables.read("unlabelled_texts").withColumnRenamed("text", "words")
    scored_df = score_texts(texts, tables.registry.newest())
    return scored_df.select("id", "model_version", "margin", "p_positive", "prediction")


def serve_newest_committed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the `input` topic as versions are committed, recording the version used for each row.

    The `serve-published` command does this on a live stream.
    """
    tables = Tables(spark, data_dir)
    job = create_job(spark, "serve_newest_committed_model")
    serve_registry(
        tables.input_messages.stream(["input"]), tables.registry, job
    ).awaitTermination()
    return job.output.read().drop("topic")


def rescore_and_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore records after a model change and upsert the results into the score table.

    The table is seeded with the oldest version's scores for records that predate the latest
    version's commit. The latest version then rescores the entire `input` topic.
    """
    tables = Tables(spark, data_dir)
    oldest_version, latest_version, latest_commit_micros = (
        tables.registry.log()
        .agg(
            F.min("model_version"),
            F.max("model_version"),
            F.max_by(F.unix_micros("committed_at"), "model_version"),
        )
        .first()
    )
    oldest_model, latest_model = tables.registry.load([oldest_version, latest_version])
    score_table = ScoreTable(create_run_folder(spark, "rescore_and_upsert") / "scores")
    historical_df = read_message_texts(tables).filter(
        F.unix_micros("msg_ts") < latest_commit_micros
    )
    score_table.merge(score_texts(historical_df, oldest_model))
    score_table.merge(score_texts(read_message_texts(tables, "input"), latest_model))
    return score_table.read()


def sender_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per sender with its prediction counts and the score of its latest message."""
    tables = Tables(spark, data_dir)
    job = create_job(spark, "sender_scores_upsert")
    records = tables.input_messages.stream().filter(
        "msg_key IS NOT NULL AND msg_value IS NOT NULL"
    )
    scored_df = score_texts(decode_records(records), tables.registry.newest())
    sender_summary = sender_scores()
    sender_summary.start(scored_df.drop("words"), job).awaitTermination()
    return sender_summary.read(job)


def prediction_rate_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and positive predictions per topic and round, including late-arriving data."""
    tables = Tables(spark, data_dir)
    job = create_job(spark, "prediction_rate_by_round")
    scored_df = score_texts(
        decode_records(tables.input_messages.stream()), tables.registry.newest()
    )
    rate_summary = prediction_rates(Schedule().round_seconds)
    scores = scored_df.select("topic", "msg_ts", "p_positive", "prediction")
    rate_summary.start(scores, job).awaitTermination()
    return rate_summary.read(job)


def model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published version's confusion matrix on the labelled lines of its topic."""
    tables = Tables(spark, data_dir)
    return run_report_for_all_versions(
        confusion_counts, read_binary_labelled_lines(tables), tables.registry
    )


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how well each version ranks positives above negatives, independent of threshold."""
    tables = Tables(spark, data_dir)
    return run_report_for_all_versions(
        ranking_quality, read_binary_labelled_lines(tables), tables.registry
    )


def model_version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live predictions that differ between consecutive model versions."""
    tables = Tables(spark, data_dir)
    return run_report_for_all_versions(
        disagreement, read_message_texts(tables), tables.registry, overlap=1
    )


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each version's live scores, for drift detection and threshold tuning."""
    tables = Tables(spark, data_dir)
    return run_report_for_all_versions(
        score_quantiles, read_message_texts(tables), tables.registry
    )


def explain_model_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's top hash buckets by absolute weight, with their top live tokens."""
    tables = Tables(spark, data_dir)
    return get_top_weighted_buckets(read_message_texts(tables), tables.registry)
