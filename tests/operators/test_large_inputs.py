"""Test the code paths for large or skewed inputs by forcing them on small datasets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id, unwrap_udt

from streamlearn.operators import lookup, monitoring, timeline
from streamlearn.operators.lookup import LookupTable
from streamlearn.operators.ranking import with_row_index
from streamlearn.operators.themes import ThemeSettings, fit_themes
from streamlearn.plans import clustering, published_models, text_features
from tests.brute_force import group_by_key
from tests.compare import assert_matches_sql, assert_rows
from tests.plans import test_clustering, test_online_regression, test_text_features
from tests.plans.test_against_sql import SQL_BY_JOB
from tests.plans.test_clustering import compute_online_assignments


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


@pytest.fixture
def three_models_per_plan(monkeypatch):
    monkeypatch.setattr(timeline, "_FEW_MODELS", 1)
    for module in (timeline, monitoring):
        monkeypatch.setattr(module, "MODELS_PER_PASS", 3)


def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, settings, no_broadcasts
):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 32)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(6000, numPartitions=8).selectExpr("id", key_expr)
    table = LookupTable(
        spark.range(3000).selectExpr("id AS key", "-id AS value"), "key"
    )
    joined_df = table.attach(skewed_df)

    assert not table.is_broadcast
    expected = [
        -7 if n % 3 == 0 else -n if n % 3 == 1 and n < 3000 else None
        for n in range(6000)
    ]
    assert_rows(joined_df.select("id", "value"), enumerate(expected))
    for result in (
        joined_df,
        table.attach(skewed_df.drop("id")),
    ):  # without ids, hot-key rows are identical
        partition_sizes = result.groupBy(spark_partition_id()).count().collect()
        assert max(size for _, size in partition_sizes) < 2000


def generate_ratings():
    rng = np.random.default_rng(0)
    pairs = [(0, item) for item in range(20)] + [(1 + n % 7, n // 2) for n in range(40)]
    return [(user, item, float(rng.integers(1, 6))) for user, item in pairs]


def test_fit_themes_uses_every_row_of_large_table(spark):
    texts_df = spark.range(21_000, numPartitions=4).selectExpr("string(id) AS words")
    model = fit_themes(texts_df, ThemeSettings(themes=2, buckets=1 << 17))
    used_buckets = (
        model.transform(texts_df)
        .select(unwrap_udt("features")["indices"][0])
        .toArrow()[0]
    )
    bucket_weights = model.stages[-1].topicsMatrix().toArray().sum(axis=1)
    assert (
        bucket_weights[used_buckets.to_numpy()].min()
        > np.delete(bucket_weights, used_buckets.to_numpy()).max()
    )


def test_row_index_is_contiguous_across_range_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", False)
    ranked_df = with_row_index(spark.range(1000), [desc("id")], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_rows(ranked_df, [(n, 999 - n) for n in range(1000)])


@pytest.mark.parametrize(
    "job",
    [
        published_models.model_version_disagreement,
        published_models.model_confusion_counts,
        published_models.serve_newest_committed_model,
    ],
)
def test_models_exceeding_per_plan_limit_match_sql(
    spark, made_up, three_models_per_plan, job
):
    assert_matches_sql(job(spark, made_up.path), SQL_BY_JOB[job], made_up.path)


def test_online_states_exceeding_per_plan_limit_match_reference(
    spark, made_up, three_models_per_plan
):
    expected = [
        (*row.key, row.batch_id, row.label, n)
        for row, n, _ in compute_online_assignments(made_up)
    ]
    assert_rows(
        clustering.online_kmeans_train_and_predict(spark, made_up.path), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        published_models.sender_scores_upsert,
        published_models.prediction_rate_by_round,
        clustering.preview_each_batch,
    ],
)
def test_backlog_split_into_micro_batches_matches_sql(
    spark, made_up, file_by_file, no_broadcasts, job
):
    assert_matches_sql(job(spark, made_up.path), SQL_BY_JOB[job], made_up.path)


@pytest.mark.parametrize(
    "check",
    [
        test_clustering.test_online_kmeans_train_and_predict,
        test_clustering.test_kmeans_label_by_cluster,
        test_clustering.test_kmeans_farthest_points,
        test_clustering.test_kmeans_embedding_stream,
        test_online_regression.test_online_linear_train_and_predict,
        test_online_regression.test_online_linear_test_then_train,
        test_online_regression.test_online_logistic_train_and_predict,
        test_online_regression.test_online_text_classifier,
        test_text_features.test_live_feature_drift,
    ],
)
def test_online_results_are_independent_of_micro_batch_boundaries(
    spark, made_up, file_by_file, check
):
    check(lambda job: job(spark, made_up.path), made_up)


def test_sketches_merge_across_micro_batches(spark, made_up, request):
    single_batch_rows = text_features.bucket_load_estimate(
        spark, made_up.path
    ).collect()
    request.getfixturevalue("file_by_file")
    multi_batch_df = text_features.bucket_load_estimate(spark, made_up.path)
    assert any("change=1" in file for file in multi_batch_df.inputFiles())
    assert_rows(multi_batch_df, single_batch_rows)
