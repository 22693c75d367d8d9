"""DataFrame assertions that ignore row order and tolerate floating-point error."""

import math
from numbers import Real
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.functions import convert_timezone, lit


def assert_rows(df, expected, tolerance=1e-9):
    actual = sorted(map(_normalize_value, df.collect()), key=_sort_key)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the columns and rows match a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        expected = conn.execute(sql).fetchall()
        assert df.columns == [column[0] for column in conn.description]
    timestamp_cols = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    utc_cols = {
        name: convert_timezone(None, lit("UTC"), name) for name in timestamp_cols
    }
    assert_rows(df.withColumns(utc_cols), expected)


def assert_quantile(actual, values, pct, slack):
    """Assert that `actual` is in `values` and ranks within `slack` percentage points of `pct`."""
    epsilon = 1e-12 * abs(actual) + 1e-300
    assert np.abs(values - actual).min() <= epsilon
    assert 100 * np.mean(values <= actual + epsilon) >= pct - slack
    assert 100 * np.mean(values < actual - epsilon) <= pct + slack


def collect_by_key(df, *key_cols):
    """Collect rows into a dict by key, asserting that the key is unique."""
    rows = df.collect()
    by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(by_key) == len(rows), f"{key_cols} repeats"
    return by_key


def collect_in_key_order(keys, df, *key_cols):
    """Collect rows in the order of `keys`, asserting that the DataFrame has exactly those keys."""
    by_key, keys = collect_by_key(df, *key_cols), list(keys)
    assert set(by_key) == set(keys)
    return [by_key[key] for key in keys]


def _normalize_value(value):
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple, np.ndarray))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, Real):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
