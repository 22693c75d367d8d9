"""Registry of published text classifiers, stored as tables so that any job can score with them."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

from streamlearn.models import BUCKETS, BucketModel
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import Location

LOG_SCHEMA = (
    "model_version bigint, topic string, intercept double, committed_at timestamp"
)
WEIGHTS_SCHEMA = "model_version bigint, bucket_no int, coef double"


class ModelRegistry:
    """Versioned model store backed by the `model_weights` and `model_log` tables in one folder.

    A version's weights are written first, then its log row commits it. Only committed versions
    are loaded, so a partially written model is never served.
    """

    def __init__(self, folder: Location, buckets: int = BUCKETS):
        self.folder = folder
        self.buckets = buckets
        self._log = Ledger(folder / "model_log.parquet", LOG_SCHEMA)
        self._weights = Ledger(folder / "model_weights.parquet", WEIGHTS_SCHEMA)
        self._loaded: dict[int, BucketModel] = {}

    def log(self) -> DataFrame:
        """Return the commit log, with one row per version that is ready to serve."""
        return self._log.read()

    def weights(self) -> DataFrame:
        """Return the sparse coefficients of committed versions. Missing buckets are implicitly 0."""
        return self._weights.read().join(self.log(), "model_version", "left_semi")

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            row.model_version for row in self.log().select("model_version").collect()
        )

    def succession(self, start_micros: int, end_micros: int) -> list[tuple[int, int]]:
        """Return (activation time, version) pairs for a time range in epoch microseconds.

        The highest committed version is active, so a version committed after a higher one is
        omitted. Of the commits before `start_micros`, only the one active at that time is collected.
        """
        commit_micros = F.unix_micros("committed_at")
        grouped_by_time = (
            self.log()
            .filter(commit_micros <= end_micros)
            .groupBy(F.greatest(commit_micros, F.lit(start_micros)))
        )
        commits = grouped_by_time.max("model_version").collect()
        activations: list[tuple[int, int]] = []
        for timestamp, version in sorted(commits):
            if not activations or version > activations[-1][1]:
                activations.append((timestamp, version))
        return activations

    def newest(self) -> BucketModel:
        """Load the committed model with the highest version number."""
        log_df = self.log().orderBy(F.desc("model_version")).limit(1)
        models = self._with_coefs(log_df)
        if not models:
            raise LookupError(f"no model has been published to {self.folder.path}")
        return models[0]

    def load(self, versions: Sequence[int | None]) -> list[BucketModel | None]:
        """Load the given committed versions in order, passing None values through.

        Reads at most `buckets` rows per version. Models from the previous call are cached.
        """
        requested = set(versions) - {None}
        models = {
            version: self._loaded[version] for version in requested & set(self._loaded)
        }
        if uncached := sorted(requested - set(models)):
            log_df = self.log().filter(F.col("model_version").isin(uncached))
            models |= {model.version: model for model in self._with_coefs(log_df)}
        if missing := sorted(requested - set(models)):
            raise LookupError(
                f"versions {missing} are not logged in {self.folder.path}"
            )
        self._loaded = models
        return [models.get(version) for version in versions]

    def publish(self, model: BucketModel) -> None:
        """Publish a model for serving. No-op if its version is already committed."""
        if model.version is None or len(model.coefs) != self.buckets:
            raise ValueError(
                f"a published model needs a version and {self.buckets} coefficients"
            )
        entry_name = f"version_{model.version}"
        if entry_name in self._log:
            return
        if (
            entry_name in self._weights
        ):  # A previous attempt failed before writing its log row.
            self._weights.set_aside(entry_name)
        weights = [
            {"model_version": model.version, "bucket_no": bucket_no, "coef": coef}
            for bucket_no, coef in enumerate(model.coefs)
            if coef != 0
        ]
        self._weights.put(entry_name, weights)
        log_entry = {
            "model_version": model.version,
            "topic": model.topic,
            "intercept": model.intercept,
            "committed_at": datetime.now(timezone.utc),
        }
        self._log.put(entry_name, [log_entry])

    def _with_coefs(self, log_df: DataFrame) -> list[BucketModel]:
        log_rows = log_df.select("model_version", "topic", "intercept").collect()
        models = {
            version: BucketModel(intercept, [0.0] * self.buckets, version, topic)
            for version, topic, intercept in log_rows
        }
        weights_df = self._weights.read().filter(
            F.col("model_version").isin(list(models))
        )
        for version, bucket_no, coef in weights_df.collect():
            models[version].coefs[bucket_no] = coef
        return list(models.values())
