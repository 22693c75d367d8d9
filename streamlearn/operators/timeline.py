"""Point-in-time model lookup: score each row with the model active at its time, without a shuffle."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Any, Generic, TypeVar

from pyspark.sql import Column, DataFrame, functions as F

from streamlearn.functions.algebra import nested_lit
from streamlearn.functions.periods import search_sorted

Model = TypeVar("Model")
# (effective time, version) pairs sorted by time. No version is active before the first entry.
VersionChanges = Sequence[tuple[int, int | None]]

# Models are sent to the executors as literals in the query plan. This caps the number per plan;
# data that needs more models is processed in multiple passes.
MODELS_PER_PASS = 64
# Loading up to this many models is cheaper than scanning the data to find which are needed.
_FEW_MODELS = 16


@dataclass(frozen=True)
class TimeSegment(Generic[Model]):
    """The rows in a time range and the sequence of models active during it."""

    rows: DataFrame
    models: Sequence[Model | None]
    position: Column

    def pick(self, getter: Callable[[Model], Any], data_type: str) -> Column:
        """Return a column of `getter` applied to each row's active model, or null if it has none."""
        values = [None if model is None else getter(model) for model in self.models]
        return nested_lit(values, f"array<{data_type}>")[self.position]


def split_into_passes(items: Sequence[int]) -> Iterator[Sequence[int]]:
    """Split a sequence of batches or rounds into chunks of at most `MODELS_PER_PASS`."""
    return (
        items[offset : offset + MODELS_PER_PASS]
        for offset in range(0, len(items), MODELS_PER_PASS)
    )


def build_segment(
    rows: DataFrame,
    time_col: str,
    starts: Sequence[int],
    models: Sequence[Model | None],
) -> TimeSegment[Model]:
    """Build a segment. `starts` holds the ascending effective times of all models but the first."""
    return TimeSegment(rows, models, search_sorted(time_col, starts))


def _prune_version_changes(
    rows: DataFrame, time_col: str, version_changes: VersionChanges
) -> VersionChanges:
    """Drop versions that are only active outside the rows' time range. Short lists are not pruned."""
    if len(version_changes) <= _FEW_MODELS:
        return version_changes
    min_time, max_time = rows.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return []
    low, high = (
        bisect_right(version_changes, bound, key=itemgetter(0))
        for bound in (min_time, max_time)
    )
    return version_changes[max(low - 1, 0) : high]


def split_into_segments(
    rows: DataFrame,
    time_col: str,
    version_changes: VersionChanges,
    load_models: Callable[[list[int | None]], Sequence[Model | None]],
) -> Iterator[TimeSegment[Model]]:
    """Split `rows` into segments by the integer column `time_col`. Usually there is only one.

    `load_models` is called lazily, once per segment, to resolve its versions to models.
    """
    version_changes = _prune_version_changes(rows, time_col, version_changes)
    starts = [start for start, _ in version_changes]
    versions = [None, *(version for _, version in version_changes)]
    for low in range(0, len(versions), MODELS_PER_PASS):
        high = low + MODELS_PER_PASS
        segment_df = rows
        if low > 0:
            segment_df = segment_df.filter(F.col(time_col) >= starts[low - 1])
        if high < len(versions):
            segment_df = segment_df.filter(F.col(time_col) < starts[high - 1])
        yield build_segment(
            segment_df,
            time_col,
            starts[low : high - 1],
            load_models(versions[low:high]),
        )
