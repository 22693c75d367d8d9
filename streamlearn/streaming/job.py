"""Shared streaming job setup: working directory, trigger, checkpoint and exactly-once output."""

import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamlearn.execution import cached, run_concurrently
from streamlearn.operators.quarantine import filter_valid_rows, rejected
from streamlearn.storage.locations import Location
from streamlearn.storage.tables import AppendTable

# Both callbacks take a micro-batch and its ID. The last micro-batch is replayed after a crash.
BatchHandler = Callable[[DataFrame, int], None]
BatchTransform = Callable[[DataFrame, int], DataFrame | Iterable[DataFrame]]

PREVIEW_ROWS = 12
_POLL_SECONDS = 0.05

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint when restarted with the same `folder`.

    If `interval_seconds` is set, it triggers at that interval until stopped. Otherwise it processes
    the available data and terminates. Set `console` to print a preview of the rows it writes.
    """

    folder: Location
    interval_seconds: float | None = None
    console: bool = False

    @cached_property
    def output(self) -> AppendTable:
        return AppendTable(self.folder / "output")

    @cached_property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.folder / "quarantine")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this job's checkpoint and trigger."""
        writer = stream.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
        )

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`."""
        return self.writer(stream).foreachBatch(handler).start()

    def process(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Like `start`, but rows that failed validation go to `reject` instead of `handler`."""

        def route_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            with cached(batch_df):
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: handler(filter_valid_rows(batch_df), micro_batch_id),
                    lambda: self.reject(rejected(batch_df), micro_batch_id),
                )

        return self.start(
            stream, route_batch if "reason" in stream.columns else handler
        )

    def serve(self, stream: DataFrame, transform: BatchTransform) -> StreamingQuery:
        """Like `process`, but apply `transform` to each micro-batch and emit the result."""
        return self.process(
            stream,
            lambda df, micro_batch_id: self.emit(
                transform(df, micro_batch_id), micro_batch_id
            ),
        )

    def emit(
        self, results: DataFrame | Iterable[DataFrame], micro_batch_id: int
    ) -> None:
        """Append a micro-batch's results to `output`, unless an earlier attempt committed them."""
        self.output.append(results, micro_batch_id)
        path = self.output.part(micro_batch_id).path
        _log.info("committed %s", path)
        if self.console:
            print_preview(self.folder.spark.read.parquet(path))

    def reject(self, invalid_df: DataFrame, micro_batch_id: int) -> None:
        """Append a micro-batch's invalid rows to `quarantine`, rebalanced to avoid small files."""
        self.quarantine.append(invalid_df.hint("rebalance"), micro_batch_id)


def print_preview(df: DataFrame) -> None:
    """Print the first few rows of a DataFrame for manual inspection."""
    df.show(PREVIEW_ROWS, truncate=60)


def run_until(
    *queries: StreamingQuery, seconds: float | None = None, grace_seconds: float = 60
) -> None:
    """Wait until all queries terminate, one fails or `seconds` elapse, then stop them all.

    A running micro-batch gets `grace_seconds` to finish; otherwise it is replayed on restart.
    """
    try:
        _wait_until(lambda: not any([_is_running(query) for query in queries]), seconds)
        for query in queries:
            _wait_until(
                lambda: not (_is_running(query) and _is_busy(query)), grace_seconds
            )
            query.stop()
    finally:
        for query in queries:
            query.stop()


def iter_ticks(
    interval: float, seconds: float | None = None, delay: float = 0
) -> Iterator[None]:
    """Yield at each wall-clock multiple of `interval` plus `delay`, for `seconds` or forever."""
    deadline = math.inf if seconds is None else time.time() + seconds
    while (now := time.time()) < deadline:
        time.sleep(min(interval - (now - delay) % interval, deadline - now))
        yield


def _is_running(query: StreamingQuery) -> bool:
    is_active = query.isActive
    if failure := query.exception():
        raise failure
    return is_active


def _is_busy(query: StreamingQuery) -> bool:
    return query.status["isTriggerActive"]


def _wait_until(is_done: Callable[[], bool], seconds: float | None) -> None:
    start_time = time.monotonic()
    while not is_done() and (
        seconds is None or time.monotonic() - start_time < seconds
    ):
        time.sleep(_POLL_SECONDS)
