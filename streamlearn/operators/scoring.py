"""Score texts with linear models stored as coefficients."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamlearn.functions.algebra import (
    nested_lit,
    predicted_class,
    sigmoid,
    sparse_dot,
)
from streamlearn.models import BucketModel, create_local_df
from streamlearn.operators.features import with_bucket_counts
from streamlearn.operators.timeline import TimeSegment

COEFFICIENT_SCHEMA = "bucket_no int, coef double"
INTERCEPT_BUCKET = -1


def sparse_dot_product(coefs: Column) -> Column:
    """Return the dot product of `coefs` and each row's sparse vector (`bucket_nos`, `counts`)."""
    return sparse_dot(F.col("bucket_nos"), F.col("counts"), coefs)


def margin_of(model: BucketModel) -> Column:
    """Return the model's margin for each row's `bucket_nos` and `counts`."""
    return (
        sparse_dot_product(nested_lit(model.coefs, "array<double>")) + model.intercept
    )


def with_scores(df: DataFrame, margin: Column) -> DataFrame:
    """Add `margin` and the derived `p_positive` and `prediction` columns."""
    return df.withColumn("margin", margin).withColumns(
        {
            "p_positive": sigmoid(F.col("margin")),
            "prediction": predicted_class(F.col("margin")),
        }
    )


def score_texts(texts: DataFrame, model: BucketModel) -> DataFrame:
    """Score the `words` column and add `model_version`. Scores are null where `words` is null."""
    counts_df = with_bucket_counts(texts, len(model.coefs))
    versioned_df = counts_df.withColumn(
        "model_version", F.lit(model.version).cast("bigint")
    )
    return with_scores(versioned_df, margin_of(model)).drop("bucket_nos", "counts")


def score_segment(segment: TimeSegment[BucketModel], num_buckets: int) -> DataFrame:
    """Like `score_texts`, but use each row's active model. Rows without a model get nulls."""
    coefs = segment.pick(lambda model: model.coefs, "array<double>")
    intercept = segment.pick(lambda model: model.intercept, "double")
    version = segment.pick(lambda model: model.version, "bigint")
    versioned_df = with_bucket_counts(segment.rows, num_buckets).withColumn(
        "model_version", version
    )
    return with_scores(versioned_df, sparse_dot_product(coefs) + intercept).drop(
        "bucket_nos", "counts"
    )


def to_coefficient_table(spark: SparkSession, model: BucketModel) -> DataFrame:
    """Convert a model to a DataFrame with one row per bucket and the intercept in bucket -1."""
    indexed_coefs = enumerate([model.intercept, *model.coefs], start=INTERCEPT_BUCKET)
    records = [
        {"bucket_no": bucket_no, "coef": coef} for bucket_no, coef in indexed_coefs
    ]
    return create_local_df(spark, records, COEFFICIENT_SCHEMA)


def from_coefficient_table(coef_df: DataFrame, num_buckets: int) -> BucketModel:
    """Rebuild a model from the output of `to_coefficient_table`. Missing buckets default to 0."""
    in_range_df = coef_df.filter(
        F.col("bucket_no").between(INTERCEPT_BUCKET, num_buckets - 1)
    )
    coefs = dict(in_range_df.select("bucket_no", "coef").collect())
    intercept = coefs.get(INTERCEPT_BUCKET, 0.0)
    return BucketModel(
        intercept, [coefs.get(bucket_no, 0.0) for bucket_no in range(num_buckets)]
    )
