"""Token distribution drift between live messages and a classifier's training data."""

from pyspark.sql import DataFrame, functions as F

from streamlearn.functions.algebra import nested_lit
from streamlearn.functions.periods import period_index
from streamlearn.models import BUCKETS
from streamlearn.operators.features import count_tokens, with_token_bucket
from streamlearn.storage.locations import Location
from streamlearn.streaming.summaries import Summary

_ROUND_KEY = ("topic", "round_id")


def feature_drift(
    training_df: DataFrame,
    baseline: Location,
    round_seconds: int,
    num_buckets: int = BUCKETS,
) -> Summary:
    """Build a message summary of total tokens, unseen tokens and `distance` per topic and round.

    `distance` is the total variation distance between the hash bucket distributions of the messages
    and of `words` in `training_df`; it is null if the training data has no tokens. Training counts
    are written to `baseline` on the first call only, so a restarted job uses the same baseline.
    Tokens are aggregated before the baseline join, so even a hot token is one row per round.
    """
    counts = with_token_bucket(count_tokens(training_df), num_buckets)
    baseline.publish(lambda staging: counts.write.parquet(staging.path))
    baseline_df = baseline.spark.read.schema(counts.schema).parquet(baseline.path)
    bucket_counts = dict(baseline_df.groupBy("bucket_no").sum("occurrences").collect())
    total = sum(bucket_counts.values())
    frequencies = [
        bucket_counts.get(i, 0) / total if total else None for i in range(num_buckets)
    ]
    sums = [F.sum(name).alias(name) for name in ("occurrences", "unseen")]

    def count_live_tokens(messages: DataFrame) -> DataFrame:
        with_round_id = messages.withColumn(
            "round_id", period_index("msg_ts", round_seconds)
        )
        live_df = with_token_bucket(
            count_tokens(with_round_id, *_ROUND_KEY), num_buckets
        )
        joined = live_df.join(
            baseline_df.selectExpr("token", "true AS is_known"), "token", "left"
        )
        return joined.withColumn("unseen", F.expr("IF(is_known, 0, occurrences)"))

    def compute_distance(df: DataFrame) -> DataFrame:
        # Both distributions sum to 1, so half the L1 distance is the sum of positive differences.
        baseline_freq = nested_lit(frequencies, "array<double>")[
            F.col("bucket_no")
        ].alias("usual")
        buckets = F.sort_array(
            F.collect_list(F.struct("occurrences", baseline_freq))
        ).alias("used")
        positive_diff_sum = F.aggregate(
            "used",
            F.lit(0.0 if total else None).cast("double"),
            lambda acc, bucket: acc
            + F.greatest(
                bucket["occurrences"] / F.col("occurrences") - bucket["usual"], F.lit(0)
            ),
        )
        distance = F.when(positive_diff_sum > 1, 1.0).otherwise(positive_diff_sum)
        return (
            df.groupBy(*_ROUND_KEY)
            .agg(*sums, buckets)
            .withColumn("distance", distance)
            .drop("used")
        )

    return Summary(
        count_live_tokens,
        lambda df: df.groupBy(*_ROUND_KEY, "bucket_no").agg(*sums),
        compute_distance,
    )
