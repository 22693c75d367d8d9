"""Online learning that updates a model with each event-time batch of a stream.

A *batch* is the set of rows sharing a `batch_id`, which identifies an event-time window. It is
independent of Spark's micro-batches: one micro-batch may contain a day of batches, part of one, or
late rows for a batch that was trained on long ago. The final states are always the same as if
every row had arrived on time.

A model drains its source's backlog in micro-batches of bounded size before predicting, so results
do not depend on micro-batch boundaries. A live job repeats this cycle.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlearn.execution import run_concurrently
from streamlearn.models import State
from streamlearn.operators.timeline import TimeSegment, split_into_passes, build_segment
from streamlearn.schemas import LINE_KEY
from streamlearn.storage.journal import BatchJournal
from streamlearn.storage.states import StateHistory
from streamlearn.streaming.job import StreamJob

_log = logging.getLogger(__name__)


class Learner(Protocol):
    """A model whose state is a small set of rows conforming to `state_schema`."""

    state_schema: str
    start: State

    def update(self, state: State, batch_df: DataFrame) -> State:
        """Return the state after training on a non-empty batch."""


class Predictor(Learner, Protocol):
    """A learner that can also make predictions from its states."""

    def predict(self, segment: TimeSegment[State]) -> DataFrame:
        """Return the segment's rows, each scored with the state that applies to it."""


class SufficientStatsLearner(Learner, Protocol):
    """A learner that needs only state-independent sufficient statistics if `learns_from_sums`.

    One pass then covers many batches. Each state stores its batch's `sums`, so late rows are added
    incrementally and subsequent batches are retrained without rereading their rows.
    """

    learns_from_sums: bool

    def sums_by_batch(self, df: DataFrame, batch_ids: Sequence[int]) -> np.ndarray:
        """Return one row of sufficient statistics per batch. `batch_ids` must be ascending."""

    def update_on_sums(self, state: State, sums: np.ndarray) -> State:
        """Like `update`, but using the batch's sufficient statistics."""


class OnlineModel:
    """Wraps a learner and persists its data in a job's directory.

    `states` holds one version per batch. Rows redelivered by a later micro-batch are deduplicated
    by `key`. An empty key disables deduplication.
    """

    def __init__(
        self,
        learner: Learner | SufficientStatsLearner,
        job: StreamJob,
        key: Sequence[str] = LINE_KEY,
    ):
        self.learner = learner
        self.job = job
        self.states = StateHistory(job.folder / "states", learner.state_schema)
        self.states.begin(learner.start)
        self._key = key
        self._learns_from_sums = getattr(learner, "learns_from_sums", False)
        self._journal: BatchJournal | None = None

    def train(self, training_df: DataFrame) -> None:
        """Train on all available data in a stream of validated rows with a `batch_id` column."""
        self._work_off(training_df.withColumn("is_training", F.lit(True)))

    def train_and_predict(self, stream: DataFrame, columns: Sequence[str]) -> None:
        """Train on the rows flagged `is_training`, as in `train`, then score the rest.

        Each row is scored with the state after all batches up to and including its own, and its
        `columns` are appended to the job's output. Predictions are final: training rows that
        arrive after this call update the states but not the existing predictions.
        """
        self._work_off(stream)
        for part in range(self.job.output.next_part(), self._journal.last_part + 1):
            self.job.emit((df.select(*columns) for df in self._predictions(part)), part)

    def _work_off(self, stream: DataFrame) -> None:
        if self._journal is None:
            self._journal = BatchJournal(
                self.job.folder / "journal", stream.schema, self._key
            )
        query = replace(self.job, interval_seconds=None).start(stream, self._take_in)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._learn(self._outdated())

    def _take_in(self, df: DataFrame, micro_batch_id: int) -> None:
        self._journal.add(df, micro_batch_id)
        run_concurrently(
            df.sparkSession,
            lambda: self._learn(self._worth_learning_now()),
            lambda: self.job.reject(
                self._journal.rejected_rows(micro_batch_id), micro_batch_id
            ),
        )

    def _worth_learning_now(self) -> list[int]:
        """Return the batches to train on while the source may still have a backlog.

        Sufficient statistics are reusable, so they are never deferred. Other learners defer the
        last batch, which may be incomplete, and all late-data corrections until the source is
        drained. Otherwise they would retrain on an out-of-order backlog for every micro-batch.
        """
        pending_ids = self._outdated()
        if self._learns_from_sums:
            return pending_ids
        return (
            []
            if any(self.states.revision(n) >= 0 for n in pending_ids)
            else pending_ids[:-1]
        )

    def _outdated(self) -> list[int]:
        """Return the batches whose state is missing rows from that batch or an earlier one."""
        outdated, required_revision = [], -1
        for batch_id, last_part in self._journal.training_batches().items():
            required_revision = max(required_revision, last_part)
            if self.states.revision(batch_id) < required_revision:
                outdated.append(batch_id)
        return outdated

    def _learn(self, pending_ids: Sequence[int]) -> None:
        """Train on consecutive batches, using the journal's latest part as the state revision."""
        if not pending_ids:
            return
        prev_state = self.states.after(self.states.last_batch(up_to=pending_ids[0] - 1))
        updates = (self._updates_on_sums if self._learns_from_sums else self._updates)(
            prev_state, pending_ids
        )
        for state_no, (batch_id, state) in enumerate(
            zip(pending_ids, updates), prev_state[0]["state_no"] + 1
        ):
            self.states.commit(
                state, state_no, batch_id, revision=self._journal.last_part
            )
            _log.info("learnt batch %d as state %d", batch_id, state_no)

    def _updates(self, state: State, pending_ids: Sequence[int]) -> Iterator[State]:
        for batch_id in pending_ids:
            state = self.learner.update(
                state, self._journal.training_rows({batch_id: -1})
            )
            yield state

    def _updates_on_sums(
        self, state: State, pending_ids: Sequence[int]
    ) -> Iterator[State]:
        last_parts = self._journal.training_batches()
        for batch_ids in split_into_passes(pending_ids):
            revisions = {
                batch_id: self.states.revision(batch_id) for batch_id in batch_ids
            }
            stale = {n: part for n, part in revisions.items() if part < last_parts[n]}
            new_rows = self._journal.training_rows(stale)
            deltas = dict(zip(stale, self.learner.sums_by_batch(new_rows, list(stale))))
            for batch_id, part in revisions.items():
                stored = self.states.after(batch_id)[0]["sums"] if part >= 0 else 0
                state = self.learner.update_on_sums(
                    state, np.add(stored, deltas.get(batch_id, 0))
                )
                yield state

    def _predictions(self, part: int) -> Iterator[DataFrame]:
        # Yield an empty DataFrame for a part with no test rows, so the output still has a schema.
        for batch_ids in list(split_into_passes(self._journal.test_batches(part))) or [
            []
        ]:
            states = [
                self.states.after(self.states.last_batch(up_to=n)) for n in batch_ids
            ]
            df = self._journal.test_rows(batch_ids, part)
            segment = build_segment(
                df, "batch_id", batch_ids[1:], states or [self.learner.start]
            )
            yield self.learner.predict(segment)


def union_training_and_test(training_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test streams for `train_and_predict`, so they share a checkpoint."""
    return training_df.withColumn("is_training", F.lit(True)).unionByName(
        test_df.withColumn("is_training", F.lit(False)), allowMissingColumns=True
    )


def serve_latest_state(
    stream: DataFrame,
    states: StateHistory,
    predict: Callable[[DataFrame, State], DataFrame],
    job: StreamJob,
) -> StreamingQuery:
    """Score each micro-batch with the latest state committed by a separate training job.

    The two jobs share only the state history, so neither blocks the other. Each output row
    includes the `state_no` it was scored with.
    """

    def score_batch(batch_df: DataFrame, _micro_batch_id: int) -> DataFrame:
        states.refresh()
        state = states.latest()
        return predict(
            batch_df.withColumn("state_no", F.lit(state[0]["state_no"])), state
        )

    return job.serve(stream, score_batch)
