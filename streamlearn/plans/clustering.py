"""K-means jobs that train on `vector_lines` and evaluate on the labelled `point_lines`."""

from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.execution import cached
from streamlearn.models import State, create_local_df
from streamlearn.operators.cluster_reports import (
    find_farthest_points,
    count_labels_by_cluster,
    compute_radius_quantiles,
)
from streamlearn.operators.kmeans import (
    CLUSTER_SCHEMA,
    DecayConfig,
    DecayComparison,
    OnlineKMeans,
    init_clusters_from_centres,
    fit_clusters,
    init_random_clusters,
    compute_silhouette_scores,
    with_nearest_cluster,
)
from streamlearn.operators.numeric_lines import check_features
from streamlearn.operators.quarantine import filter_valid_rows
from streamlearn.plans.inputs import (
    CLUSTER_DIMENSION,
    read_line_stream,
    start_centres,
    valid_lines,
)
from streamlearn.plans.runs import create_job, run_stream_to_table, trained
from streamlearn.schemas import LINE_KEY
from streamlearn.sources.tables import SCHEMAS, Tables
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import create_run_folder
from streamlearn.storage.states import StateHistory
from streamlearn.streaming.job import PREVIEW_ROWS, run_until
from streamlearn.streaming.online import (
    OnlineModel,
    serve_latest_state,
    union_training_and_test,
)
from streamlearn.streaming.summaries import BatchPreview

LATEST_BATCH_ONLY = DecayConfig(decay=0)
# The weight of each centre before training, as an equivalent number of points.
INITIAL_WEIGHT = 0.5

CENTRE_XYZ_EXPRS = ("centre[0] AS x", "centre[1] AS y", "centre[2] AS z")
_ASSIGNMENT_COLUMNS = ("cluster_no", "squared_distance")


def online_kmeans_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update four centres on each training batch and assign that batch's test points to them.

    The `cluster` command runs this on watched directories and resumes from the stored centres.
    """
    return _assign_clusters_online("online_kmeans", spark, data_dir).drop(
        "squared_distance"
    )


def kmeans_label_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare online cluster assignments with the true labels of the test points in each batch."""
    return count_labels_by_cluster(
        _assign_clusters_online("kmeans_label_by_cluster", spark, data_dir)
    )


def kmeans_farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's outliers: the 12 test points farthest from that batch's centres."""
    assignments = _assign_clusters_online("kmeans_farthest_points", spark, data_dir)
    return find_farthest_points(assignments, PREVIEW_ROWS)


def online_kmeans_random_start(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run online k-means from four randomly initialised centres and return the state history.

    The `cluster` command makes the number of centres, dimension, weight and seed configurable.
    """
    learner = OnlineKMeans(
        init_random_clusters(4, CLUSTER_DIMENSION, INITIAL_WEIGHT, seed),
        LATEST_BATCH_ONLY,
    )
    vectors = read_line_stream(Tables(spark, data_dir), "vector_lines")
    states = trained("online_kmeans_random_start", vectors, learner).read(
        with_start=True
    )
    return states.selectExpr("state_no", "cluster_no", *CENTRE_XYZ_EXPRS, "weight")


def kmeans_centre_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cluster drift: return the centres after each batch, giving earlier batches no weight."""
    return _compute_centre_history(
        "kmeans_centre_history", spark, data_dir, LATEST_BATCH_ONLY
    )


def kmeans_half_life_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres after each batch, using a decay half-life of two batches."""
    return _compute_centre_history(
        "kmeans_half_life_batches", spark, data_dir, DecayConfig.half_life(2)
    )


def kmeans_half_life_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres after each batch, using a decay half-life of 20,000 points."""
    decay_config = DecayConfig.half_life(20_000, unit="points")
    return _compute_centre_history(
        "kmeans_half_life_points", spark, data_dir, decay_config
    )


def kmeans_decay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three decay factors by how well each model fits the next batch."""
    tables = Tables(spark, data_dir)
    decay_pcts = [0, 50, 100]
    decay_configs = [DecayConfig(pct / 100) for pct in decay_pcts]
    learner = DecayComparison(start_centres(tables, "near"), decay_configs)
    states = trained(
        "kmeans_decay_comparison", read_line_stream(tables, "vector_lines"), learner
    ).read()
    return states.groupBy(
        F.lit(decay_pcts)[F.col("model_no")].alias("decay_pct"), "batch_id"
    ).agg(
        F.sum("points").alias("points"),
        F.max("cost_before").alias("cost_before"),
        F.max("cost_after").alias("cost_after"),
    )


def kmeans_score_against_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score in two independent streams that share only the committed centres.

    Scoring starts after the first committed update, so it never serves untrained centres while
    training data is pending. After that, which state scores a given row depends on timing.
    """
    tables = Tables(spark, data_dir)
    learner = OnlineKMeans(start_centres(tables, "near"), LATEST_BATCH_ONLY)
    model = OnlineModel(learner, create_job(spark, "kmeans_live_training"))
    scoring_job = create_job(spark, "kmeans_live_scoring")
    state_history = StateHistory(model.states.folder, CLUSTER_SCHEMA)
    points = read_line_stream(tables, "point_lines")

    def assign_clusters(df: DataFrame, clusters: State) -> DataFrame:
        return with_nearest_cluster(df, clusters).select(
            *LINE_KEY, "label", "state_no", *_ASSIGNMENT_COLUMNS
        )

    with ThreadPoolExecutor(1) as pool:
        training_future = pool.submit(
            model.train, read_line_stream(tables, "vector_lines")
        )
        while (
            state_history.last_batch() is None
            and wait([training_future], timeout=0.05).not_done
        ):
            state_history.refresh()
        run_until(
            serve_latest_state(points, state_history, assign_clusters, scoring_job)
        )
        training_future.result()
    return scoring_job.output.read()


def kmeans_embedding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online k-means on the 64-dimensional embeddings, with the first four as initial centres.

    Embeddings have no timestamps, so they are assigned to batches by `vec_id` modulo 4.
    """
    tables = Tables(spark, data_dir)
    num_clusters = 4
    dimension = 64
    num_batches = 4

    def check_embeddings(embeddings: DataFrame) -> DataFrame:
        features = F.col("embedding").cast("array<double>").alias("features")
        batch_id = F.pmod("vec_id", F.lit(num_batches)).alias("batch_id")
        return check_features(
            embeddings.select("vec_id", batch_id, features), dimension
        )

    initial_rows = (
        filter_valid_rows(check_embeddings(tables.read("embeddings")))
        .orderBy("vec_id")
        .take(num_clusters)
    )
    clusters_df = create_local_df(spark, [], CLUSTER_SCHEMA)
    if len(initial_rows) == num_clusters:
        initial_state = init_clusters_from_centres(
            [row.features for row in initial_rows], INITIAL_WEIGHT
        )
        learner = OnlineKMeans(initial_state, DecayConfig(0.5))
        vectors = check_embeddings(tables.stream("embeddings"))
        clusters_df = trained(
            "kmeans_embedding_stream", vectors, learner, key=()
        ).read_latest()
    coordinates = F.posexplode("centre").alias("dim_no", "coordinate")
    return clusters_df.select("cluster_no", coordinates, "weight")


def kmeans_revive_dying_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update poorly initialised centres once on all vectors and report which one is reinitialised."""
    tables = Tables(spark, data_dir)
    learner = OnlineKMeans(start_centres(tables, "stray"), LATEST_BATCH_ONLY)
    state = learner.update(learner.start, valid_lines(tables, "vector_lines"))
    clusters_df = create_local_df(spark, state, CLUSTER_SCHEMA)
    return clusters_df.selectExpr(
        "cluster_no", *CENTRE_XYZ_EXPRS, "weight", "points", "outcome"
    )


def kmeans_batch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 centres on all vectors and save them as initial centres for online clustering."""
    tables = Tables(spark, data_dir)
    folder = create_run_folder(spark, "kmeans_batch_fit")
    vectors = valid_lines(tables, "vector_lines")
    (clusters,) = fit_clusters(vectors, [start_centres(tables, "wide")], iterations=20)
    centres_ledger = Ledger(folder / "start_centres.parquet", SCHEMAS["start_centres"])
    centres_ledger.put(
        "fitted", [{**cluster, "set_name": "fitted"} for cluster in clusters]
    )
    clusters_df = create_local_df(spark, clusters, f"{CLUSTER_SCHEMA}, cost double")
    return clusters_df.selectExpr("cluster_no", *CENTRE_XYZ_EXPRS, "points", "cost")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on all vectors for k from 2 to 8 and flag the k with the best silhouette score."""
    tables = Tables(spark, data_dir)
    k_values = range(2, 9)
    wide_centres = start_centres(tables, "wide")
    initial_states = [
        [row for row in wide_centres if row["cluster_no"] < k] for k in k_values
    ]
    with cached(valid_lines(tables, "vector_lines").select("features")) as vectors:
        models = fit_clusters(vectors, initial_states, iterations=20)
        silhouette_by_k = dict(
            zip(k_values, compute_silhouette_scores(vectors, models))
        )
    scored_k_values = [k for k in k_values if silhouette_by_k[k] is not None]
    best_k = max(
        scored_k_values, key=lambda k: round(silhouette_by_k[k], 10), default=None
    )
    records = [
        {
            "k": k,
            "cost": sum(cluster["cost"] for cluster in model),
            "silhouette": silhouette_by_k[k],
            "is_best": k == best_k,
        }
        for k, model in zip(k_values, models)
    ]
    return create_local_df(
        spark, records, "k int, cost double, silhouette double, is_best boolean"
    )


def kmeans_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stream of labelled points to the nearest of 32 fixed centres."""
    tables = Tables(spark, data_dir)
    clusters = start_centres(tables, "wide")
    return run_stream_to_table(
        "kmeans_assign_points",
        read_line_stream(tables, "point_lines"),
        lambda points: with_nearest_cluster(points, clusters).select(
            *LINE_KEY, "label", *_ASSIGNMENT_COLUMNS
        ),
    )


def kmeans_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance-to-centre quantiles for each cluster, for use as outlier thresholds."""
    tables = Tables(spark, data_dir)
    assignments = with_nearest_cluster(
        valid_lines(tables, "vector_lines"), start_centres(tables, "wide")
    )
    return compute_radius_quantiles(assignments, pcts=(50, 90, 99))


def preview_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first 12 (label, cluster) pairs in each batch."""
    tables = Tables(spark, data_dir)
    preview = BatchPreview(create_job(spark, "preview_each_batch"))
    clusters = start_centres(tables, "near")
    points = read_line_stream(tables, "point_lines")
    preview.start(
        points, lambda df: with_nearest_cluster(df, clusters)
    ).awaitTermination()
    return preview.read()


def _assign_clusters_online(
    job_name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    job = create_job(spark, job_name)
    model = OnlineModel(
        OnlineKMeans(start_centres(tables, "near"), LATEST_BATCH_ONLY), job
    )
    vectors = read_line_stream(tables, "vector_lines")
    points = read_line_stream(tables, "point_lines")
    combined_df = union_training_and_test(vectors, points)
    model.train_and_predict(
        combined_df, [*LINE_KEY, "batch_id", "label", *_ASSIGNMENT_COLUMNS]
    )
    return job.output.read()


def _compute_centre_history(
    job_name: str, spark: SparkSession, data_dir: str, decay_config: DecayConfig
) -> DataFrame:
    tables = Tables(spark, data_dir)
    learner = OnlineKMeans(start_centres(tables, "near"), decay_config)
    states = trained(job_name, read_line_stream(tables, "vector_lines"), learner).read()
    return states.selectExpr(
        "batch_id", "cluster_no", *CENTRE_XYZ_EXPRS, "weight", "points"
    )
