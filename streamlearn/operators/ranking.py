"""Rank rows without shuffling an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, functions as F

from streamlearn.functions.algebra import nested_lit
from streamlearn.storage.locations import checkpoint_to_shared_folder

# `monotonically_increasing_id` stores a row's position within its partition in these low bits,
# and the partition ID in the upper bits.
_POSITION_BITS = 33


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `rank_no`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row index in the given sort order.

    Rows are range-partitioned and numbered within each partition, and only the partition sizes
    are collected. The checkpoint prevents recomputation from sampling different range boundaries.
    """
    sorted_df = checkpoint_to_shared_folder(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    position = F.col(index_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(
        index_col, nested_lit(list(offsets), "array<bigint>")[partition_id] + position
    )
