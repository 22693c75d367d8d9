"""One-hot encoding for high-cardinality columns, such as user ids.

`StringIndexer` collects its categories into one array, so this module keeps them in a table.
"""

from pyspark.sql import DataFrame, functions as F

from streamlearn.operators.lookup import LookupTable
from streamlearn.operators.ranking import with_row_index


def fit_categories(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct non-null value a `hot_index`, by descending count and then by value."""
    counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    return with_row_index(counts, [F.desc("count"), column], "hot_index").drop("count")


def one_hot_encode(df: DataFrame, categories: LookupTable) -> DataFrame:
    """Add each row's one-hot vector as its `vector_size` and the `hot_index` of its nonzero entry.

    The last index is reserved for nulls and values not seen during training.
    """
    unknown_index = F.lit(categories.count).cast("bigint")
    return categories.attach(df).select(
        *df.columns,
        (unknown_index + 1).alias("vector_size"),
        F.coalesce("hot_index", unknown_index).alias("hot_index"),
    )
