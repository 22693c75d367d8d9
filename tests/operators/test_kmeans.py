import numpy as np
import pytest
from pyspark.mllib.clustering import StreamingKMeansModel

from streamlearn.operators import passes
from streamlearn.operators.kmeans import (
    DecayConfig,
    OnlineKMeans,
    init_clusters_from_centres,
    init_random_clusters,
    load_clusters,
    with_nearest_cluster,
)
from tests.brute_force import find_nearest_centre
from tests.compare import assert_rows

CENTRES = [[0.0, 0.0], [10.0, 10.0]]
BATCH = [[1.0, 1.0], [3.0, 1.0], [9.0, 9.0]]


def create_features_df(spark, vectors):
    return spark.createDataFrame(
        [(vector,) for vector in vectors], "features array<double>"
    )


def update_initial_state(points_df, decay_config):
    learner = OnlineKMeans(init_clusters_from_centres(CENTRES, weight=2), decay_config)
    return learner.update(learner.start, points_df)


@pytest.mark.parametrize(
    "batch, decay, unit",
    [
        (BATCH, 0, "batches"),
        (BATCH, 1, "batches"),
        (BATCH, 0.5, "batches"),
        (BATCH, 0.5, "points"),
        (BATCH[:2], 0, "batches"),
    ],
)
def test_update_matches_mllib(spark, batch, decay, unit):
    state = update_initial_state(
        create_features_df(spark, batch), DecayConfig(decay, unit)
    )
    mllib_model = StreamingKMeansModel(CENTRES, [2.0, 2.0])
    mllib_model.update(spark.sparkContext.parallelize(batch, 1), decay, unit)
    assert np.allclose(
        [row["centre"] for row in state], mllib_model.centers, rtol=1e-15, atol=0
    )
    assert [row["weight"] for row in state] == pytest.approx(mllib_model.clusterWeights)


def test_shuffle_aggregation_matches_driver_aggregation(spark, monkeypatch):
    points_df = create_features_df(spark, BATCH * 5)
    expected = update_initial_state(points_df, DecayConfig(0.5))
    monkeypatch.setattr(passes, "MAX_COLLECTED_NUMBERS", 0)
    assert update_initial_state(points_df.repartition(3), DecayConfig(0.5)) == expected


def test_empty_batch_leaves_centres_unchanged(spark):
    state = update_initial_state(create_features_df(spark, []), DecayConfig(0))
    assert [(row["centre"], row["outcome"]) for row in state] == [
        (c, "plain") for c in CENTRES
    ]


@pytest.mark.parametrize("count", [3, 60])
def test_assigns_nearest_centre_and_breaks_ties_by_lowest_index(spark, count):
    rng = np.random.default_rng(0)
    centres = rng.integers(-2, 3, (count, 2)).astype(float).tolist()
    points = rng.integers(-3, 4, (50, 2)).astype(float).tolist()
    assigned_df = with_nearest_cluster(
        create_features_df(spark, points), init_clusters_from_centres(centres, weight=1)
    )
    assert_rows(
        assigned_df,
        [(point, *find_nearest_centre(point, centres)) for point in points],
        tolerance=0,
    )


def test_weight_halves_after_one_half_life():
    assert DecayConfig.half_life(2).discount(points=99) ** 2 == pytest.approx(0.5)
    assert DecayConfig.half_life(100, "points").discount(points=100) == 0.5


@pytest.mark.parametrize(
    "settings", [(-0.1,), (1.1,), (0.5, "days"), (0.5, "points", 0)]
)
def test_rejects_invalid_decay_config(settings):
    with pytest.raises(ValueError):
        DecayConfig(*settings)


def test_random_init_is_deterministic_per_seed():
    clusters = init_random_clusters(count=4, dimension=3, weight=0.5, seed=1)
    assert (
        clusters
        == init_random_clusters(4, 3, 0.5, seed=1)
        != init_random_clusters(4, 3, 0.5, seed=2)
    )


def test_rejects_empty_centre_set(spark):
    with pytest.raises(ValueError, match="between 1 and"):
        load_clusters(
            spark.createDataFrame([], "cluster_no int, centre array<int>, weight int")
        )
