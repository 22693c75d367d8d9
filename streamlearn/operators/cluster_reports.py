"""Reports on cluster assignments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from streamlearn.operators.quantiles import compute_quantiles
from streamlearn.operators.ranking import get_top_n_per_group
from streamlearn.schemas import LINE_KEY


def count_labels_by_cluster(assignments_df: DataFrame) -> DataFrame:
    """Count points by batch, cluster and label, and flag each cluster's majority label.

    Cluster IDs are arbitrary, so compare them to true labels with this contingency table
    rather than by equality.
    """
    cluster_keys = ["batch_id", "cluster_no"]
    counts_df = assignments_df.groupBy(*cluster_keys, "label").agg(
        F.count("*").alias("points")
    )
    # Aggregate instead of using a window: any number is a valid label, so cardinality can be high.
    majority_df = counts_df.groupBy(*cluster_keys).agg(
        F.expr("min_by(label, (-points, label)) AS label")
    )
    flagged_df = majority_df.withColumn("is_majority", F.lit(True))
    return counts_df.join(flagged_df, [*cluster_keys, "label"], "left").fillna(
        False, ["is_majority"]
    )


def find_farthest_points(assignments_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` points per batch with the largest `distance` to their nearest centre."""
    distances_df = assignments_df.withColumn("distance", F.sqrt("squared_distance"))
    ranked_df = get_top_n_per_group(
        distances_df, ["batch_id"], [F.desc("distance"), *LINE_KEY], top_n
    )
    return ranked_df.select("batch_id", "rank_no", *LINE_KEY, "cluster_no", "distance")


def compute_radius_quantiles(
    assignments_df: DataFrame, pcts: Sequence[int]
) -> DataFrame:
    """Compute the `radius` around each non-empty cluster's centre containing `pct`% of its points."""
    distances_df = assignments_df.withColumn("radius", F.sqrt("squared_distance"))
    return compute_quantiles(
        distances_df, ["cluster_no"], "radius", pcts, count="points"
    )
