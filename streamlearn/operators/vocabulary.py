"""Hash bucket statistics for choosing the number of buckets and the regularisation strength."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from streamlearn.models import BUCKETS, create_local_df
from streamlearn.operators.features import term_counts, count_tokens, with_token_bucket
from streamlearn.operators.ranking import get_top_n_per_group

# 2^12 registers give a HyperLogLog (HLL) sketch of at most 4 kB with a standard error of 1.6%.
_SKETCH_REGISTER_BITS = 12


def compute_bucket_statistics(
    examples: DataFrame, num_buckets: int = BUCKETS
) -> DataFrame:
    """Compute each bucket's document frequency (overall and positive) and count mean and stddev.

    Only non-zero counts are aggregated; zeros are accounted for through the row count. The variance
    uses exact integer sums to avoid catastrophic cancellation at any data size.
    """
    num_rows = examples.count()
    sums = (
        term_counts(examples.select("label", "words"), num_buckets)
        .groupBy("bucket_no")
        .agg(
            F.count("*").alias("used_rows"),
            F.count_if(F.col("label") == 1).alias("positive_rows"),
            F.sum("tf").alias("total"),
            F.sum(F.col("tf") * F.col("tf")).alias("squares"),
        )
    )
    all_buckets = examples.sparkSession.range(num_buckets).selectExpr(
        "int(id) AS bucket_no"
    )
    variance_numerator = f"CAST(squares AS decimal(19)) * {num_rows} - CAST(total AS decimal(19)) * total"
    return (
        all_buckets.join(sums, "bucket_no", "left")
        .fillna(0)
        .selectExpr(
            "bucket_no",
            "used_rows",
            "positive_rows",
            f"try_divide(total, {num_rows}D) AS mean_count",
            f"sqrt(try_divide(double({variance_numerator}), {num_rows * (num_rows - 1)}D)) AS std_count",
        )
    )


def compute_hash_collisions(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute collision statistics for each bucket count in `widths`, scanning the texts once.
    `displaced` counts the occurrences of all but the most frequent token in each bucket.
    """
    vocabulary = count_tokens(texts)
    for width in widths:
        vocabulary = with_token_bucket(vocabulary, width, name=str(width))
    bucket_loads = (
        vocabulary.unpivot("occurrences", list(map(str, widths)), "width", "bucket_no")
        .groupBy(F.col("width").cast("int").alias("num_buckets"), "bucket_no")
        .agg(
            F.count("*").alias("load"),
            (F.sum("occurrences") - F.max("occurrences")).alias("displaced"),
        )
    )
    totals = bucket_loads.groupBy("num_buckets").agg(
        F.sum("load").alias("distinct_tokens"),
        F.count("*").alias("used_buckets"),
        F.max("load").alias("max_load"),
        F.sum("displaced").alias("displaced"),
    )
    records = [{"num_buckets": width} for width in widths]
    all_widths = create_local_df(texts.sparkSession, records, "num_buckets int")
    return all_widths.join(totals, "num_buckets", "left").fillna(0)


def get_top_tokens_per_bucket(
    texts: DataFrame, top_n: int, num_buckets: int = BUCKETS
) -> DataFrame:
    """Return each non-empty bucket's `occurrences` and its `top_n` most frequent `top_tokens`."""
    vocabulary = with_token_bucket(count_tokens(texts), num_buckets)
    totals = vocabulary.groupBy("bucket_no").agg(
        F.sum("occurrences").alias("occurrences")
    )
    ranked_df = get_top_n_per_group(
        vocabulary, ["bucket_no"], [F.desc("occurrences"), "token"], top_n
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("rank_no", "token")))["token"]
    return totals.join(
        ranked_df.groupBy("bucket_no").agg(sorted_tokens.alias("top_tokens")),
        "bucket_no",
    )


def build_bucket_sketches(texts: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Aggregate `occurrences` and a fixed-size HLL `sketch` of the tokens per topic and bucket."""
    # Prefix each token because HLL sketches ignore the empty string, which is a valid token.
    sketch = F.hll_sketch_agg(F.concat(F.lit(" "), "token"), _SKETCH_REGISTER_BITS)
    return (
        with_token_bucket(count_tokens(texts, "topic"), num_buckets)
        .groupBy("topic", "bucket_no")
        .agg(F.sum("occurrences").alias("occurrences"), sketch.alias("sketch"))
    )


def merge_bucket_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_bucket_sketches` across batches."""
    return sketches.groupBy("topic", "bucket_no").agg(
        F.sum("occurrences").alias("occurrences"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_tokens(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its approximate distinct token count."""
    estimate = F.least(F.hll_sketch_estimate("sketch"), "occurrences")
    return sketches.withColumn("distinct_estimate", estimate).drop("sketch")
