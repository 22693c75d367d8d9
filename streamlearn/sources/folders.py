"""Ingest text files from watched folders whose writers reuse file names and write in place.

Spark's file source tracks files by path only: it never reprocesses a reused name, and it may read
a file that is still being written. This collector detects changes in modification time or size,
and copies each file to a table of lines once it is complete. Jobs stream from that table.
"""

import logging
import re
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window, functions as F
from pyspark.sql.streaming import DataStreamReader

from streamlearn.execution import cached, map_concurrently
from streamlearn.functions.periods import period_index
from streamlearn.models import Record, create_local_df
from streamlearn.operators.lookup import LookupTable
from streamlearn.schemas import FOLDER_LINE_SCHEMA
from streamlearn.sources.parquet import create_rate_limited_reader
from streamlearn.storage.ledger import Ledger
from streamlearn.storage.locations import Location, load_paths
from streamlearn.storage.tables import AppendTable, KeyedTable

# Larger backlogs are split into multiple parts to cap the number of files in a query plan.
FILES_PER_PART = 10_000
# Overlap file listing and query planning for one part with execution of the others.
_MAX_CONCURRENT_PARTS = 4
# Estimated cost of opening a file, as the bytes of text that could be processed in the same time.
_OPEN_COST_BYTES = 64 << 10

_FILE_KEY_COLUMNS = ["folder", "file_name"]
_FILE_VERSION_COLUMNS = ["uri", "written", "length"]
_VERSION_SCHEMA = "folder string, file_name string, written bigint, length bigint"
# Per-file copy state: file ID, modification time when first copied, line count and checksum.
_COPY_SCHEMA = "struct<file_id: bigint, stamp: bigint, lines: bigint, checksum: bigint>"

_log = logging.getLogger(__name__)


class _FileChangedError(Exception):
    """Raised when a file is modified while it is being copied."""


@dataclass(frozen=True)
class FileCompletionPolicy:
    """Rules for deciding when a file in a watched folder is complete.

    A file written `in_place` is complete once it ends in a newline and has been unmodified for
    `quiet_seconds`. Without a trailing newline, the timeout is `patience_seconds`. Lines appended
    later keep the same file ID; any other change is treated as a new file.
    """

    in_place: bool = True
    quiet_seconds: float = 2
    patience_seconds: float = 600


# For writers that rename complete files into place: no waiting, and every change is a new file.
ATOMIC_RENAME_POLICY = FileCompletionPolicy(
    in_place=False, quiet_seconds=0, patience_seconds=0
)


def assign_batch_ids(lines_df: DataFrame, seconds: int) -> DataFrame:
    """Replace `file_name` and `file_ts` with `batch_id`, the index of the file's time window."""
    return lines_df.withColumn("batch_id", period_index("file_ts", seconds)).drop(
        "file_name", "file_ts"
    )


class FolderCollector:
    """Recursively ingests named folders into the `lines` table in `target`, copying each line once.

    If `batch_seconds` is set, files are deferred until their batch interval ends, so that all files
    in a batch reach a job together. Supports LF and CRLF line endings.
    """

    def __init__(
        self,
        folders: Mapping[str, Location],
        target: Location,
        writers: FileCompletionPolicy = FileCompletionPolicy(),
        batch_seconds: int | None = None,
    ):
        self._spark = target.spark
        self._session = _create_small_files_session(target.spark)
        self._folders = folders
        self._writers = writers
        self._batch_seconds = batch_seconds
        self._lines = AppendTable((target / "lines").make_folder())
        self._copied = KeyedTable(
            Location(self._session, target.path) / "copied", _get_latest_file_versions
        )
        # Seed the table with an empty file so jobs write their tables even if no input arrives.
        Ledger(self._lines.folder, FOLDER_LINE_SCHEMA).put("empty", [])

    def read(self) -> DataFrame:
        """Return the lines ingested so far, with schema `FOLDER_LINE_SCHEMA`."""
        return _read_lines(self._lines.folder, self._spark.read)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future lines."""
        return _read_lines(self._lines.folder, create_rate_limited_reader(self._spark))

    def poll(self) -> int:
        """Copy all complete files that are new or modified, and return the number copied."""
        cutoff = time.time() - self._writers.quiet_seconds
        if self._batch_seconds is not None:
            cutoff -= cutoff % self._batch_seconds
        num_copied = 0
        while True:
            changed_files = self._changed_files(before=int(cutoff * 1e6))
            while files := list(
                islice(changed_files, _MAX_CONCURRENT_PARTS * FILES_PER_PART)
            ):
                counts = self._copy_in_parts(files)
                num_copied += sum(filter(None, counts))
                if None in counts:
                    break  # Refresh the listing; the modified file is now past the cutoff.
            else:
                return num_copied

    def _changed_files(self, before: int) -> Iterator[Record]:
        """Return new or modified files, oldest first, with any previous `copy` state."""
        # Each part includes its own manifest, so data and metadata stay consistent after a crash.
        last_merged_part = self._copied.version()
        for part in (part for part in self._lines.parts() if part > last_merged_part):
            self._copied.upsert(
                _get_manifest(self._lines.part(part)).read(["files"]), part
            )
        files_df = self._listing().filter(F.col("written") < before)
        if self._copied.version() >= 0:
            copied_df = self._copied.read().selectExpr(
                *_FILE_KEY_COLUMNS, "struct(written, length) AS seen", "copy"
            )
            files_df = files_df.join(copied_df, _FILE_KEY_COLUMNS, "left").filter(
                "NOT seen <=> struct(written, length)"
            )
        sorted_rows = files_df.orderBy("written", *_FILE_KEY_COLUMNS).toLocalIterator()
        return (row.asDict(recursive=True) for row in sorted_rows)

    def _listing(self) -> DataFrame:
        def list_files(name: str, folder: Location) -> DataFrame:
            root = folder.file_system.makeQualified(folder.hadoop_path).toString()
            return self._files_in([folder.make_folder().path]).select(
                F.lit(name).alias("folder"),
                F.substr("path", F.lit(len(root) + 2)).alias("file_name"),
                "*",
            )

        return reduce(
            DataFrame.union, (list_files(*item) for item in self._folders.items())
        )

    def _files_in(self, paths: list[str]) -> DataFrame:
        reader = self._session.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return load_paths(self._session, reader, map(_escape_glob, paths)).selectExpr(
            "unix_micros(modificationTime) AS written",
            "length",
            "_metadata.file_path AS uri",
            "path",
        )

    def _copy_in_parts(self, files: list[Record]) -> list[int | None]:
        """Copy parts concurrently. Return each part's file count, or None if a change aborted it."""
        first_part = self._lines.next_part()

        def copy_part(start: int) -> int | None:
            part = first_part + start // FILES_PER_PART
            try:
                return self._copy(files[start : start + FILES_PER_PART], part)
            except _FileChangedError:
                return None

        return map_concurrently(
            self._spark, copy_part, range(0, len(files), FILES_PER_PART)
        )

    def _copy(self, files: list[Record], part: int) -> int:
        files = [file | {"file_no": file_no} for file_no, file in enumerate(files)]
        text_df = self._text_of(files)
        with cached(text_df), cached(
            _compute_block_offsets(text_df)
        ) as block_offsets_df:
            lines_df = _with_line_numbers(text_df, block_offsets_df)
            file_stats = {
                row["file_no"]: row
                for row in _compute_file_stats(lines_df).toArrow().to_pylist()
            }
            complete_files = [
                self._identified(
                    file, file_stats[file_no], part * FILES_PER_PART + file_no
                )
                for file_no, file in enumerate(files)
                if file_no in file_stats
                and self._is_complete(file, file_stats[file_no])
            ]
            if complete_files:
                self._lines.part(part).publish(
                    lambda staging_dir: self._write(
                        lines_df, complete_files, staging_dir
                    )
                )
                _log.info(
                    "copied %d files to %s",
                    len(complete_files),
                    self._lines.part(part).path,
                )
        return len(complete_files)

    def _text_of(self, files: list[Record]) -> DataFrame:
        """Read the lines with numeric file and block IDs, since paths are longer than most lines."""
        reader = self._session.read.format("text").options(
            lineSep="\n", ignoreMissingFiles=True, recursiveFileLookup=True
        )
        paths = (_escape_glob(file["path"]) for file in files)
        text_df = load_paths(self._session, reader, paths).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
        schema = f"uri string, file_no bigint, copy {_COPY_SCHEMA}"
        return text_df.join(
            F.broadcast(create_local_df(self._session, files, schema)), "uri"
        ).selectExpr(
            "file_no",
            f"start * {FILES_PER_PART} + file_no AS block",
            "copy.lines AS copied_lines",
            "position",
            "line",
        )

    def _is_complete(self, file: Record, stats: Record) -> bool:
        # Account for the 3-byte UTF-8 BOM, which the reader strips.
        is_missing_newline = stats["bytes"] - file["length"] in (1, 1 - 3)
        age_seconds = time.time() - file["written"] / 1e6
        return not is_missing_newline or age_seconds >= self._writers.patience_seconds

    def _identified(self, file: Record, stats: Record, new_id: int) -> Record:
        """Return the file with updated `copy` state and `done`, the count of lines already copied."""
        previous_state = file.get("copy")
        content_stats = {name: stats[name] for name in ("lines", "checksum")}
        is_append_only = (
            self._writers.in_place
            and previous_state is not None
            and previous_state["lines"] < stats["lines"]
            and previous_state["checksum"] == stats["checksum_of_start"]
        )
        if is_append_only:
            return file | {
                "done": previous_state["lines"],
                "copy": previous_state | content_stats,
            }
        return file | {
            "done": 0,
            "copy": {"file_id": new_id, "stamp": file["written"]} | content_stats,
        }

    def _write(
        self, lines_df: DataFrame, files: list[Record], staging_dir: Location
    ) -> None:
        schema = f"uri string, file_no bigint, done bigint, copy {_COPY_SCHEMA}, {_VERSION_SCHEMA}"
        files_df = F.broadcast(create_local_df(self._session, files, schema))
        lines_df.join(files_df, "file_no").filter("line_no > done").selectExpr(
            "copy.file_id",
            "line_no",
            "file_name",
            "timestamp_micros(copy.stamp) AS file_ts",
            r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS line",
            "folder",
        ).write.parquet(staging_dir.path)
        paths = sorted({file["path"] for file in files})
        try:
            current_files_df = self._files_in(paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise _FileChangedError from error
        if current_files_df.join(files_df, _FILE_VERSION_COLUMNS, "semi").count() < len(
            paths
        ):
            raise _FileChangedError
        _get_manifest(staging_dir).put("files", files)


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config, tuned to list or read many small files per task.

    By default, Spark launches a task for each listed path, for every few files read, and for each
    shuffle partition of a cached table, regardless of its size.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    conf = spark.conf.getAll | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Cache compression only helps with repeated values, so it is rarely worthwhile for lines.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    for key, value in conf.items():
        is_modifiable = not key.startswith("spark.") or session.conf.isModifiable(key)
        if is_modifiable and inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def _read_lines(
    folder: Location, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    return reader.schema(FOLDER_LINE_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )


def _get_manifest(part: Location) -> Ledger:
    return Ledger(part / "_contents", f"{_VERSION_SCHEMA}, copy {_COPY_SCHEMA}")


def _get_latest_file_versions(files: DataFrame) -> DataFrame:
    latest_version = F.max(F.struct("copy", "written", "length")).alias("last")
    return (
        files.groupBy(_FILE_KEY_COLUMNS)
        .agg(latest_version)
        .select(*_FILE_KEY_COLUMNS, "last.*")
    )


def _compute_block_offsets(text: DataFrame) -> DataFrame:
    """Compute each file block's `shift`, the offset that maps row positions to line numbers."""
    blocks_df = text.groupBy("file_no", "block").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    file_window = Window.partitionBy("file_no").orderBy("block")
    offset = F.sum("size").over(file_window) - F.col("size") + 1 - F.col("first")
    return blocks_df.select("block", offset.alias("shift"))


def _with_line_numbers(text: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `line_no` using per-block offsets, so that large files can still be read in parallel."""
    return (
        LookupTable(blocks, "block")
        .attach(text)
        .withColumn("line_no", F.expr("position + shift"))
    )


def _compute_file_stats(lines_df: DataFrame) -> DataFrame:
    """Compute each file's line count, byte size (assuming a trailing newline) and checksums."""
    line_hash = F.xxhash64("line_no", "line")
    return lines_df.groupBy("file_no").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.bit_xor(line_hash).alias("checksum"),
        F.bit_xor(F.when(F.expr("line_no <= copied_lines"), line_hash)).alias(
            "checksum_of_start"
        ),
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
