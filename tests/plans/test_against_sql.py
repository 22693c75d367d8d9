"""Check each job that has a reference SQL query against that query's result in DuckDB."""

import pytest

from streamlearn.plans import (
    clustering,
    clustering_sql,
    messages,
    messages_sql,
    published_models,
    published_models_sql,
    text_features,
    text_features_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    messages.land_message_stream: messages_sql.LANDED_MESSAGES,
    messages.training_topic_snapshot: messages_sql.TOPIC_SNAPSHOT,
    messages.parse_labelled_lines: messages_sql.PARSED_LABELLED_LINES,
    messages.reject_labelled_lines: messages_sql.REJECTED_LABELLED_LINES,
    messages.publish_labelled_lines: messages_sql.PUBLISHED_LINES,
    text_features.tokenize_texts: text_features_sql.TOKENIZED_TEXTS,
    text_features.hashed_term_counts: text_features_sql.TERM_COUNTS,
    text_features.featurize_message_stream: text_features_sql.FEATURE_VECTORS,
    text_features.bucket_feature_statistics: text_features_sql.BUCKET_STATISTICS,
    text_features.bucket_collisions: text_features_sql.BUCKET_COLLISIONS,
    published_models.score_by_coefficients: published_models_sql.SCORES_BY_COEFFICIENTS,
    published_models.serve_newest_committed_model: published_models_sql.SCORES_BY_COMMITTED_MODEL,
    published_models.rescore_and_upsert: published_models_sql.RESCORED_RECORDS,
    published_models.sender_scores_upsert: published_models_sql.SENDER_SCORES,
    published_models.prediction_rate_by_round: published_models_sql.PREDICTION_RATES,
    published_models.model_confusion_counts: published_models_sql.CONFUSION_COUNTS,
    published_models.model_version_disagreement: published_models_sql.VERSION_DISAGREEMENT,
    published_models.explain_model_buckets: published_models_sql.TOP_WEIGHTED_BUCKETS,
    clustering.kmeans_assign_points: clustering_sql.ASSIGNED_POINTS,
    clustering.preview_each_batch: clustering_sql.BATCH_PREVIEWS,
    clustering.kmeans_revive_dying_cluster: clustering_sql.REVIVED_CLUSTERS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(run, data, job):
    assert_matches_sql(run(job), SQL_BY_JOB[job], data.path)
