"""Scheduled retraining of the text classifier on round-robin topics, and model serving."""

import logging
import time
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Row, functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlearn.execution import cached, coalesce_for_iteration, map_concurrently
from streamlearn.functions.periods import period_index, search_sorted
from streamlearn.models import BucketModel, Record
from streamlearn.operators.classifier import (
    STRONG_PENALTY,
    ClassifierSettings,
    to_bucket_model,
)
from streamlearn.operators.experiments import evaluate_model
from streamlearn.operators.quarantine import filter_valid_rows
from streamlearn.operators.records import check_messages
from streamlearn.operators.scoring import score_segment
from streamlearn.operators.timeline import split_into_passes, split_into_segments
from streamlearn.schemas import RECORD_KEY
from streamlearn.sources.messages import Messages
from streamlearn.storage.hashed_lines import HashedLines
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import Location
from streamlearn.storage.registry import ModelRegistry
from streamlearn.streaming.job import StreamJob

ROUND_SCHEMA = (
    "round_id bigint, train_topic string, train_rows bigint, skipped_rows bigint, "
    "positive_rows bigint, status string, log_loss double"
)
FITTED, KEPT = "fitted", "kept"

_COUNT_CONDITIONS = {
    "train_rows": "reason IS NULL",
    "skipped_rows": "reason IS NOT NULL",
    "positive_rows": "reason IS NULL AND label = 1",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """A round-robin topic schedule in which round n starts `n * round_seconds` after the epoch.

    Each round trains on everything its topic received before the round began. `recent_rounds`
    limits the lookback to that many rounds, so training cost does not grow with the topic.
    """

    topics: Sequence[str] = ("topic-0", "topic-1")
    round_seconds: int = 30
    recent_rounds: int | None = None

    def topic_of(self, round_id: int) -> str:
        return self.topics[round_id % len(self.topics)]

    def current_round(self) -> int:
        return int(time.time() // self.round_seconds)

    def round_of_record(self) -> Column:
        return period_index("msg_ts", self.round_seconds)

    def first_period(self, round_id: int) -> int | None:
        """Return the first period in a round's training window, or None if it is unbounded."""
        return None if self.recent_rounds is None else round_id - self.recent_rounds

    def learns_from(self, round_id: int, period: int) -> bool:
        """Return whether a round's training window includes lines timestamped in round `period`."""
        first = self.first_period(round_id)
        return period < round_id and (first is None or period >= first)


@dataclass(frozen=True)
class _TrainingWindow:
    """A round's training window: its topic and row counts per period range (`first` to `last`)."""

    topic: str
    counts: tuple[Row, ...]

    def select(self, lines: DataFrame) -> DataFrame:
        first = min(row.first for row in self.counts)
        last = max(row.last for row in self.counts)
        in_window = F.col("period").between(first, last) & (
            F.col("topic") == self.topic
        )
        return lines.filter(in_window).select("label", "features")

    def log_entry(self) -> Record:
        """Build a log entry with the total counts and a status for whether a fit is possible."""
        totals = {
            name: sum(row[name] for row in self.counts) for name in _COUNT_CONDITIONS
        }
        has_both_labels = 0 < totals["positive_rows"] < totals["train_rows"]
        return {
            **totals,
            "train_topic": self.topic,
            "status": FITTED if has_both_labels else KEPT,
        }


class Retrainer:
    """Fits each round's model from scratch on its topic's lines timestamped before the round.

    A fitted model is published to `registry`, versioned by round ID, before the round is logged.
    If the data is missing a class, the round is logged as `kept` and the previous model remains.
    Logged rounds are never rerun, so the job can be stopped and restarted at any time.
    """

    def __init__(
        self,
        source: Messages,
        folder: Location,
        schedule: Schedule = Schedule(),
        settings: ClassifierSettings = STRONG_PENALTY,
    ):
        self.schedule = schedule
        self.registry = ModelRegistry(folder, settings.buckets)
        self._lines = HashedLines(source, schedule.topics, folder, settings.buckets)
        self.quarantine = self._lines.quarantine
        self._spark = folder.spark
        self._source = source
        self._settings = settings
        self._entries = Ledger(folder / "round_log.parquet", ROUND_SCHEMA)

    def log(self) -> DataFrame:
        """Return the round log, with one row per completed round."""
        return self._entries.read()

    def entry(self, round_id: int) -> Record | None:
        """Return a round's log entry, or None if it has not been run."""
        name = f"round_{round_id}"
        return self._entries.get(name)[0] if name in self._entries else None

    def catch_up(
        self, last_round: int | None = None, topics: Sequence[str] = ()
    ) -> None:
        """Backfill the round after each period that has records, reading only `topics` if given."""
        next_round = (self.schedule.round_of_record() + 1).alias("round_id")
        rounds = self._source.read(topics).select(next_round).distinct()
        if last_round is not None:
            rounds = rounds.filter(F.col("round_id") <= last_round)
        self.run(
            row.round_id
            for row in rounds.join(self.log(), "round_id", "anti").collect()
        )

    def run(self, round_ids: Iterable[int]) -> None:
        """Run the given rounds, skipping any already logged. Only new records are hashed."""
        pending_ids = sorted(n for n in set(round_ids) if self.entry(n) is None)
        if not pending_ids:
            return
        lines = self._lines.refreshed().withColumn(
            "period", self.schedule.round_of_record()
        )
        lines = lines.filter(
            F.col("topic").isin(*set(map(self.schedule.topic_of, pending_ids)))
        )
        if (first_period := self.schedule.first_period(pending_ids[0])) is not None:
            start_ts = F.timestamp_seconds(
                F.lit(first_period * self.schedule.round_seconds)
            )
            lines = lines.filter(F.col("msg_ts") >= start_ts)
        with cached(
            lines.select("topic", "period", "reason", "label", "features")
        ) as lines:
            for round_ids in split_into_passes(pending_ids):
                self._commit(round_ids, lines)

    def versions_for(self, round_ids: Iterable[int]) -> dict[int, int | None]:
        """Return the model version serving each round, if any, running rounds as needed.

        A `kept` round falls back to the latest fitted one. Running one cycle of topics is enough to
        find it: a topic missing a class has always been missing it, unless `recent_rounds` is set.
        """
        round_ids = unresolved_ids = set(round_ids)
        for _ in self.schedule.topics:
            self.run(unresolved_ids)
            unresolved_ids = {
                n - 1 for n in unresolved_ids if self.entry(n)["status"] == KEPT
            }
        return self.last_fitted(round_ids)

    def last_fitted(self, round_ids: Iterable[int]) -> dict[int, int | None]:
        """Map each round to the latest already fitted round at or before it, or to None."""
        entries = {n: self.entry(n) for n in round_ids}
        versions = {
            n: n for n, entry in entries.items() if entry and entry["status"] == FITTED
        }
        fitted_df = self.log().filter(F.col("status") == FITTED)
        for unfitted_ids in split_into_passes(sorted(entries.keys() - versions.keys())):
            fallback_exprs = (
                f"max(IF(round_id <= {n}, round_id, NULL))" for n in unfitted_ids
            )
            versions |= zip(unfitted_ids, fitted_df.selectExpr(*fallback_exprs).first())
        return versions

    def _counts(self, round_ids: Sequence[int], lines: DataFrame) -> list[Row]:
        """Count rows per topic and period range, split at the rounds' training window bounds."""
        bounds = sorted(
            {*round_ids, *map(self.schedule.first_period, round_ids)} - {None}
        )
        totals = [
            F.expr(f"count_if({cond}) AS {name}")
            for name, cond in _COUNT_CONDITIONS.items()
        ]
        period_range = F.min("period").alias("first"), F.max("period").alias("last")
        range_index = search_sorted("period", bounds).alias("stretch")
        return lines.groupBy("topic", range_index).agg(*period_range, *totals).collect()

    def _commit(self, round_ids: Sequence[int], lines: DataFrame) -> None:
        """Fit the given rounds concurrently, then publish each model and log its round."""
        counts = self._counts(round_ids, lines)
        valid_df = coalesce_for_iteration(
            filter_valid_rows(lines), sum(row.train_rows for row in counts)
        )

        def fit(window: _TrainingWindow) -> tuple[LogisticRegressionModel, float]:
            training_df = window.select(valid_df)
            model = self._settings.regression().fit(training_df)
            return model, evaluate_model(training_df, model).log_loss

        windows = {round_id: self._lesson(round_id, counts) for round_id in round_ids}
        entries = {
            n: {"round_id": n, **window.log_entry()} for n, window in windows.items()
        }
        # Deduplicate the windows so that rounds with identical training data share one fit.
        unique_windows = {
            windows[n] for n in round_ids if entries[n]["status"] == FITTED
        }
        fit_results = dict(
            zip(unique_windows, map_concurrently(self._spark, fit, unique_windows))
        )
        for round_id, entry in entries.items():
            if entry["status"] == FITTED:
                model, entry["log_loss"] = fit_results[windows[round_id]]
                self.registry.publish(
                    to_bucket_model(model, round_id, entry["train_topic"])
                )
            self._entries.put(f"round_{round_id}", [entry])
            _log.info(
                "round %(round_id)d: %(train_topic)s, %(train_rows)d rows, %(status)s",
                entry,
            )

    def _lesson(self, round_id: int, counts: Sequence[Row]) -> _TrainingWindow:
        topic = self.schedule.topic_of(round_id)
        window_counts = (
            row for row in counts if self.schedule.learns_from(round_id, row.first)
        )
        return _TrainingWindow(
            topic, tuple(row for row in window_counts if row.topic == topic)
        )


class BackgroundFits:
    """Context manager that runs a retrainer's rounds one at a time on a background thread."""

    def __init__(self, retrainer: Retrainer):
        self._retrainer = retrainer
        self._thread = ThreadPoolExecutor(1)
        self._last: Future = self._thread.submit(lambda: None)

    def __enter__(self) -> "BackgroundFits":
        return self

    def __exit__(self, *_) -> None:
        self._thread.shutdown()
        self._last.result()

    def versions_for(self, round_ids: Iterable[int]) -> dict[int, int | None]:
        """Return the available versions and, if no fit is running, submit the latest round."""
        versions = self._retrainer.last_fitted(round_ids)
        if versions and self._last.done():
            self._last.result()
            self._last = self._thread.submit(
                self._retrainer.versions_for, [max(versions)]
            )
        return versions


def serve_by_round(
    records: DataFrame,
    retrainer: Retrainer,
    job: StreamJob,
    fits: BackgroundFits | None = None,
) -> StreamingQuery:
    """Score each record with the model for the round that contains its timestamp.

    A single query spans all rounds, so no records are lost between them. The first record of a new
    round triggers its fit and blocks until it completes. With `fits`, scoring does not block and
    uses the latest earlier model until the new one is ready. In a live job, records with future
    timestamps use the current model, because their own round cannot be fitted yet.
    """
    schedule = retrainer.schedule
    registry = retrainer.registry

    def score_batch(messages: DataFrame, _micro_batch_id: int) -> Iterator[DataFrame]:
        messages = messages.withColumn("round_id", schedule.round_of_record())
        round_ids = {
            row.round_id for row in messages.select("round_id").distinct().collect()
        }
        if job.interval_seconds is not None:
            round_ids = {
                min(round_id, schedule.current_round()) for round_id in round_ids
            }
        version_changes = sorted((fits or retrainer).versions_for(round_ids).items())
        for segment in split_into_segments(
            messages, "round_id", version_changes, registry.load
        ):
            yield score_segment(segment, registry.buckets).select(
                *RECORD_KEY,
                "round_id",
                segment.pick(lambda model: model.topic, "string").alias("train_topic"),
                segment.pick(get_train_row_count, "bigint").alias("train_rows"),
                F.expr(
                    "nvl2(p_positive, array(1 - p_positive, p_positive), NULL) AS probability"
                ),
                "prediction",
            )

    def get_train_row_count(model: BucketModel) -> int:
        return retrainer.entry(model.version)["train_rows"]

    return job.serve(check_messages(records), score_batch)
