"""Hashed term counts, the features of all text models.

A token's bucket is its 32-bit MurmurHash3 modulo the number of buckets, as computed by
`HashingTF`. SQL's own `hash` treats the last bytes differently and cannot stand in for it.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, functions as F

from streamlearn.functions.text import tokens, tokens_sql
from streamlearn.models import BUCKETS

# A pipeline's tokens are named after its text column, by which a loaded one tells that column.
_TOKENS_COLUMN = "_tokens"


def build_feature_stages(
    buckets: int = BUCKETS, text_column: str = "words"
) -> list[Transformer]:
    """Pipeline stages that turn a text into the sparse vector `features`. Null has no tokens."""
    name = text_column + _TOKENS_COLUMN
    cut = f"coalesce({tokens_sql(text_column)}, array())"
    return [
        SQLTransformer(statement=f"SELECT *, {cut} AS `{name}` FROM __THIS__"),
        HashingTF(inputCol=name, outputCol="features", numFeatures=buckets),
    ]


def get_text_column(stages: Sequence[Params]) -> str:
    """The column that a pipeline with `feature_stages` reads."""
    (hashing,) = (stage for stage in stages if isinstance(stage, HashingTF))
    return hashing.getInputCol().removesuffix(_TOKENS_COLUMN)


def with_feature_vector(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Replace `words` by the `features` that `pyspark.ml` estimators take."""
    return (
        PipelineModel(build_feature_stages(buckets))
        .transform(texts)
        .drop("words", "words" + _TOKENS_COLUMN)
    )


def with_bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add `bucket_nos`, the used buckets of `words` ascending, and their token `counts`.

    Both are null for null words. Each row is handled on its own, so nothing is shuffled.
    """
    tokenized = texts.withColumn("_tokens", F.coalesce(tokens("words"), F.array()))
    return _hash_tokens(tokenized, buckets).selectExpr(
        "* EXCEPT (_tokens, _hashed)",
        "IF(words IS NULL, NULL, _hashed.indices) AS bucket_nos",
        "IF(words IS NULL, NULL, _hashed.values) AS counts",
    )


def term_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row per text and used `bucket_no`, with `tf`, the number of its tokens there."""
    terms = F.inline(F.arrays_zip("bucket_nos", "counts")).alias("bucket_no", "tf")
    others = [name for name in texts.columns if name != "words"]
    rows = with_bucket_counts(texts, buckets).select(*others, terms)
    return rows.withColumn("tf", F.col("tf").cast("bigint"))


def count_tokens(texts: DataFrame, *by: str) -> DataFrame:
    """The `occurrences` of each `token`. Tasks count locally first, so no token is hot."""
    occurrences = texts.select(*by, F.explode(tokens("words")).alias("token"))
    return occurrences.groupBy(*by, "token").agg(F.count("*").alias("occurrences"))


def with_token_bucket(
    rows: DataFrame, buckets: int, name: str = "bucket_no"
) -> DataFrame:
    """Add the bucket of each row's one `token`."""
    hashed = _hash_tokens(rows.withColumn("_tokens", F.array("token")), buckets)
    # If the bucket could be null, a join on it would have a null check, and with it the hashing,
    # pushed down to every single occurrence of a token.
    bucket = F.coalesce(F.col("_hashed.indices")[0], F.lit(0))
    return hashed.withColumn(name, bucket).drop("_tokens", "_hashed")


def _hash_tokens(rows: DataFrame, buckets: int) -> DataFrame:
    hashed = HashingTF(
        inputCol="_tokens", outputCol="_hashed", numFeatures=buckets
    ).transform(rows)
    return hashed.withColumn("_hashed", F.unwrap_udt("_hashed"))
