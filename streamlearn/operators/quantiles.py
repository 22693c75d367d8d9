"""Approximate per-group percentiles, using mergeable sketches to avoid sorting entire groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# The rank error is at most 1 / accuracy of the group size, i.e. 0.05%.
_PERCENTILE_ACCURACY = 2000


def compute_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    pcts: Sequence[int],
    count: str,
) -> DataFrame:
    """Return one row per group and `pct` with the approximate percentile of `value_col`.

    Each percentile is an observed value. `count` names the column holding the exact group size.
    """
    percentiles = F.percentile_approx(
        value_col, [pct / 100 for pct in pcts], _PERCENTILE_ACCURACY
    )
    agg_df = df.groupBy(*group_cols).agg(
        F.count("*").alias(count), percentiles.alias("_values")
    )
    exploded = F.inline(F.arrays_zip(F.lit(list(pcts)), "_values")).alias(
        "pct", value_col
    )
    return agg_df.select(*group_cols, count, exploded).select(
        *group_cols, "pct", count, value_col
    )
