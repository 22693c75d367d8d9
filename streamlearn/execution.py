"""Caching and concurrency helpers for workloads with multiple Spark actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
# Below this many rows per task, task launch overhead exceeds the cost of one training iteration.
_ROWS_PER_TASK = 50_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def coalesce_for_iteration(rows: DataFrame, cached_count: int) -> DataFrame:
    """Coalesce data from a materialized cache of `cached_count` rows to limit task overhead."""
    return rows.coalesce(1 + cached_count // _ROWS_PER_TASK)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return the results in order.

    An iterative fit leaves executors idle between iterations, so a concurrent fit can use them.
    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument actions with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
