from streamlearn.plans.clustering import online_kmeans_train_and_predict
from tests.compare import assert_rows
from tests.failures import losing_workers


def test_online_predictions_are_unchanged_by_worker_loss(spark, made_up):
    expected = online_kmeans_train_and_predict(spark, made_up.path).collect()
    with losing_workers(spark):
        assert_rows(online_kmeans_train_and_predict(spark, made_up.path), expected)
