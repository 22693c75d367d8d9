"""Column expressions for time bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def period_index(timestamp_col: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    if period_seconds < 1:
        raise ValueError(f"a period lasts at least one second, not {period_seconds}")
    return F.floor(F.unix_seconds(timestamp_col) / period_seconds)


def search_sorted(column: str, starts: Sequence[int]) -> Column:
    """Count the `starts` at or below a column's value by binary search. They must be ascending."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left_sql = build_search_sql(low, mid)
        right_sql = build_search_sql(mid + 1, high)
        return f"IF(`{column}` < {starts[mid]}L, {left_sql}, {right_sql})"

    return F.expr(build_search_sql(0, len(starts)))
