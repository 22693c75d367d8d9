"""A table of scored records that newer models can rescore in place."""

from pyspark.sql import DataFrame, Window, functions as F

from streamlearn.schemas import RECORD_KEY
from streamlearn.storage.locations import Location
from streamlearn.storage.tables import KeyedTable


class ScoreTable:
    """One row per record, with the scores of the highest model version that has scored it."""

    def __init__(self, folder: Location):
        self._table = KeyedTable(
            folder, _deduplicate_by_latest_version, snapshot_every=8
        )

    def merge(self, scores: DataFrame) -> None:
        """Upsert scores: insert new records and update those scored by an older model version.

        Updated rows keep the old prediction in `previous_prediction`. Only changed rows are
        written, so the merge is idempotent.
        """
        incoming = scores.select(
            *RECORD_KEY, "model_version", "p_positive", "prediction"
        )
        if self._table.version() < 0:
            changes = incoming.withColumn(
                "previous_prediction", F.lit(None).cast("double")
            )
        else:
            current = self.read().selectExpr(
                *RECORD_KEY,
                "model_version AS previous_version",
                "prediction AS previous_prediction",
            )
            changes = (
                incoming.join(current, list(RECORD_KEY), "left")
                .filter("previous_version IS NULL OR previous_version < model_version")
                .drop("previous_version")
            )
        self._table.upsert(changes)

    def read(self) -> DataFrame:
        return self._table.read()


def _deduplicate_by_latest_version(rows: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy(*RECORD_KEY).orderBy(F.desc("model_version"))
    return (
        rows.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )
