"""Versioned state storage for online models, with one committed state per training batch."""

from pyspark.sql import DataFrame

from streamlearn.models import State
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import Location

# Batches per page directory. Bounds the file listing needed to find the latest state.
BATCHES_PER_PAGE = 1024

_INITIAL_ENTRY = "start"


class StateHistory:
    """Stores a model's initial state and its state after each training batch.

    Every row has `state_no`, the number of updates applied, and the `batch_id` of the last update
    (null for the initial state). When a batch is retrained because of late data, the new state is
    stored as a higher revision, which supersedes the earlier ones.

    Supports a single writer and any number of readers. Readers call `refresh` to see new commits.
    """

    def __init__(self, folder: Location, state_schema: str):
        self.folder = folder
        self._ledger = Ledger(folder, f"state_no int, batch_id bigint, {state_schema}")
        # Maps page -> batch ID -> revisions. Pages are loaded lazily and are None until then.
        self._pages: dict[int, dict[int, list[int]] | None] = {}
        self.refresh()

    def refresh(self) -> None:
        """Reset the page cache to pick up newly committed states."""
        self._pages = dict.fromkeys(self.folder.numbers("page"))

    def begin(self, initial_state: State) -> None:
        """Store the initial state, unless an earlier run has already stored one."""
        self._ledger.put(
            _INITIAL_ENTRY, [{**row, "state_no": 0} for row in initial_state]
        )

    def commit(self, state: State, state_no: int, batch_id: int, revision: int) -> None:
        """Atomically store the state produced by a batch."""
        revisions = self._page(batch_id // BATCHES_PER_PAGE)
        rows = [{**row, "state_no": state_no, "batch_id": batch_id} for row in state]
        self._ledger.put(_entry_name(batch_id, revision), rows)
        revisions.setdefault(batch_id, []).append(revision)

    def last_batch(self, up_to: float = float("inf")) -> int | None:
        """Return the highest committed batch ID that is at most `up_to`, if any."""
        for page in sorted(
            (n for n in self._pages if n * BATCHES_PER_PAGE <= up_to), reverse=True
        ):
            if committed_ids := [
                batch_id for batch_id in self._page(page) if batch_id <= up_to
            ]:
                return max(committed_ids)
        return None

    def revision(self, batch_id: int) -> int:
        """Return the latest revision of a batch's state, or -1 if none has been committed."""
        return max(self._page(batch_id // BATCHES_PER_PAGE).get(batch_id, [-1]))

    def after(self, batch_id: int | None) -> State:
        """Return the state after a committed batch, or the initial state if `batch_id` is None."""
        return self._ledger.get(self._name(batch_id))

    def latest(self) -> State:
        return self.after(self.last_batch())

    def read(self, with_start: bool = False) -> DataFrame:
        """Read each batch's latest state. Only pages with revised states are read file by file."""
        paths = [self._ledger.path_of(_INITIAL_ENTRY)] if with_start else []
        for page in self._pages:
            batches = self._page(page)
            if any(len(revisions) > 1 for revisions in batches.values()):
                paths += [
                    self._ledger.path_of(self._name(batch_id)) for batch_id in batches
                ]
            elif batches:
                paths.append((self.folder / f"page={page}").path)
        reader = self.folder.spark.read.schema(self._ledger.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read_latest(self) -> DataFrame:
        return self._ledger.read([self._name(self.last_batch())])

    def _page(self, page: int) -> dict[int, list[int]]:
        if self._pages.get(page) is None:
            self._pages[page] = {}
            for name in (self.folder / f"page={page}").names():
                _, batch_id, _, revision = name.partition(".")[0].split("_")
                self._pages[page].setdefault(int(batch_id), []).append(int(revision))
        return self._pages[page]

    def _name(self, batch_id: int | None) -> str:
        return (
            _INITIAL_ENTRY
            if batch_id is None
            else _entry_name(batch_id, self.revision(batch_id))
        )


def _entry_name(batch_id: int, revision: int) -> str:
    return f"page={batch_id // BATCHES_PER_PAGE}/batch_{batch_id}_revision_{revision}"
