"""Skew-aware joins to lookup tables that grow with the data, such as per-user models."""

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

BROADCAST_BYTES = 32 << 20
SALT_COLUMN = "_salt"
# A key with at least this fraction of the rows is hot. There are at most 1 / fraction such keys.
_HOT_KEY_FRACTION = 0.001
_ROW_OVERHEAD_BYTES = 32


class HotKeys:
    """Skewed join key values with too many rows for one task, detected in a single pass.

    Null is always treated as a hot key.
    """

    def __init__(self, rows: DataFrame, column: str):
        key = F.col(column)
        hot_keys = (
            rows.filter(key.isNotNull())
            .freqItems([column], _HOT_KEY_FRACTION)
            .first()[0]
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._salts = F.when(
            key.isNull() | key.isin(hot_keys), num_partitions
        ).otherwise(1)

    def dealt_out(self, rows: DataFrame) -> DataFrame:
        """Add `SALT_COLUMN`, which is evenly distributed for hot keys and 0 for all other keys."""
        # Include the partition ID so that even exact duplicates are spread across salts.
        row_hash = F.hash(F.spark_partition_id(), *rows.columns)
        return rows.withColumn(SALT_COLUMN, F.pmod(row_hash, self._salts))

    def repeated(self, table: DataFrame) -> DataFrame:
        """Replicate each row for every salt value that `dealt_out` can assign to its key."""
        return table.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts - 1))
        )


class LookupTable:
    """A lookup table with one row per `key`. Its size is estimated once and reused across joins.

    Tables up to `BROADCAST_BYTES` are broadcast. Larger tables use a salted shuffle join that
    distributes each hot key's rows across all tasks.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self._key = key
        row_size_expr = " + ".join(
            [f"{_ROW_OVERHEAD_BYTES}L", *map(_column_size_expr, table.schema)]
        )
        self.count, size_bytes = table.selectExpr(
            "count(*)", f"sum({row_size_expr})"
        ).first()
        self.is_broadcast = (size_bytes or 0) <= BROADCAST_BYTES

    def attach(self, rows: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Left join `rows` to the lookup table; its columns are null for unmatched keys.

        Pass precomputed `hot_keys` to avoid an extra pass over `rows`.
        """
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), self._key, "left")
        hot_keys = hot_keys or HotKeys(rows, self._key)
        replicated_df = hot_keys.repeated(self.table)
        return (
            hot_keys.dealt_out(rows)
            .join(replicated_df, [self._key, SALT_COLUMN], "left")
            .drop(SALT_COLUMN)
        )


def _column_size_expr(column: StructField) -> str:
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{column.name}`), 0)"
    if isinstance(column.dataType, ArrayType):
        return f"24 + 8 * greatest(size(`{column.name}`), 0)"
    return "8"
