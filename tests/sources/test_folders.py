import time
from threading import Barrier

import pytest

from streamlearn.sources import folders
from streamlearn.sources.folders import (
    ATOMIC_RENAME_POLICY,
    FolderCollector,
    FileCompletionPolicy,
)
from tests.compare import assert_rows
from tests.made_up_tables import START_EPOCH_SECONDS, write_file


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


def create_collector(folder, **options):
    return FolderCollector(
        {"training": folder / "in box"}, folder / "collected", **options
    )


def test_reused_filename_is_ingested_as_new_file_after_restart(folder, inbox):
    write_file(inbox / "0.txt", ["a", "", "a"], second=0)
    write_file(inbox / "[1] 100%.txt", ["b"], second=1)
    assert [create_collector(folder).poll(), create_collector(folder).poll()] == [2, 0]
    write_file(inbox / "0.txt", ["late"], second=-9)
    assert [create_collector(folder).poll(), create_collector(folder).poll()] == [1, 0]

    lines_df = create_collector(folder).read()
    assert lines_df.select("file_id").distinct().count() == 3
    assert_rows(
        lines_df.selectExpr(
            "file_name",
            f"unix_seconds(file_ts) - {START_EPOCH_SECONDS}",
            "line_no",
            "line",
        ),
        [
            *(("0.txt", 0, n, line) for n, line in enumerate(["a", "", "a"], 1)),
            ("[1] 100%.txt", 1, 1, "b"),
            ("0.txt", -9, 1, "late"),
        ],
    )


def test_skips_file_modified_within_quiet_period(folder, inbox):
    write_file(inbox / "0.txt", ["[1,2"], second=time.time() - START_EPOCH_SECONDS)
    assert (
        create_collector(
            folder, writers=FileCompletionPolicy(quiet_seconds=3600)
        ).poll()
        == 0
    )


def test_ingests_complete_lines_when_writer_pauses_past_quiet_period(folder, inbox):
    collector = create_collector(folder, writers=FileCompletionPolicy(quiet_seconds=0))
    inbox.mkdir()
    with open(inbox / "0.txt", "wb", buffering=0) as writer:
        for chunk, expected_count in [
            (b"[1,1]\n[2,", 0),
            (b"2]\n", 1),
            (b"[3,", 0),
            (b"3]\r\n\n", 1),
        ]:
            writer.write(chunk)
            assert collector.poll() == expected_count
    lines = enumerate(["[1,1]", "[2,2]", "[3,3]", ""], 1)
    assert_rows(
        collector.read().select("file_id", "line_no", "line"),
        [(0, *line) for line in lines],
    )
    assert collector.read().select("file_ts").distinct().count() == 1


def test_atomically_renamed_files_are_ingested_immediately(folder, inbox):
    collector = create_collector(folder, writers=ATOMIC_RENAME_POLICY)
    (inbox / "feed").mkdir(parents=True)
    for content in ("a\n", "a\nb"):
        (inbox / ".draft").write_text(content)
        (inbox / ".draft").rename(inbox / "feed" / "0.txt")
        assert collector.poll() == 1
    assert collector.read().select("file_id").distinct().count() == 2
    assert_rows(
        collector.read().select("file_name", "line"),
        [("feed/0.txt", line) for line in "aab"],
    )


def test_retries_file_modified_during_ingestion(folder, inbox, monkeypatch):
    original_with_line_numbers = folders._with_line_numbers

    def modify_file_then_number_lines(*args):
        write_file(inbox / "0.txt", ["[1,2,3]"], second=1)
        return original_with_line_numbers(*args)

    write_file(inbox / "0.txt", ["[1,2"], second=0)
    monkeypatch.setattr(folders, "_with_line_numbers", modify_file_then_number_lines)
    assert create_collector(folder).poll() == 1
    assert_rows(create_collector(folder).read().select("line"), [("[1,2,3]",)])


def test_line_numbers_are_preserved_across_input_splits(folder, inbox, settings):
    write_file(inbox / "big.txt", map(str, range(1, 3001)), second=0)
    settings("spark.sql.files.maxPartitionBytes", 2000)
    create_collector(folder).poll()
    lines_df = create_collector(folder).read().select("line_no", "line")
    assert_rows(lines_df, [(n, str(n)) for n in range(1, 3001)])


def test_backlog_is_ingested_in_parts(folder, inbox, monkeypatch):
    monkeypatch.setattr(folders, "FILES_PER_PART", 2)
    for n in range(3):
        write_file(inbox / f"{n}.txt", [str(n)], second=n)
    assert create_collector(folder).poll() == 3
    assert_rows(
        create_collector(folder).read().select("file_id", "line"),
        [(n, str(n)) for n in range(3)],
    )


def test_multipart_backlog_is_listed_once(folder, inbox, monkeypatch):
    listing_calls = []
    original_listing = FolderCollector._listing
    monkeypatch.setattr(
        FolderCollector,
        "_listing",
        lambda self: listing_calls.append(1) or original_listing(self),
    )
    monkeypatch.setattr(folders, "FILES_PER_PART", 1)
    for n in range(3):
        write_file(inbox / f"{n}.txt", [str(n)], second=n)
    assert create_collector(folder).poll() == 3
    assert len(listing_calls) == 1


def test_backlog_parts_are_written_concurrently(folder, inbox, monkeypatch):
    original_write = FolderCollector._write
    barrier = Barrier(2)

    def write_after_barrier(*args):
        barrier.wait(timeout=30)
        original_write(*args)

    monkeypatch.setattr(FolderCollector, "_write", write_after_barrier)
    monkeypatch.setattr(folders, "FILES_PER_PART", 1)
    for n in range(2):
        write_file(inbox / f"{n}.txt", [str(n)], second=n)
    assert create_collector(folder).poll() == 2
    assert_rows(
        create_collector(folder).read().select("file_id", "line"), [(0, "0"), (1, "1")]
    )


def test_file_modified_in_one_part_causes_no_data_loss_or_duplicates(
    folder, inbox, monkeypatch
):
    original_write = FolderCollector._write

    def modify_oldest_file_then_write(self, lines_df, files, staging_dir):
        if files[0]["written"] == START_EPOCH_SECONDS * 10**6:
            write_file(inbox / "0.txt", ["new"], second=9)
        original_write(self, lines_df, files, staging_dir)

    monkeypatch.setattr(FolderCollector, "_write", modify_oldest_file_then_write)
    monkeypatch.setattr(folders, "FILES_PER_PART", 1)
    for n in range(5):
        write_file(inbox / f"{n}.txt", [str(n)], second=n)
    assert [create_collector(folder).poll(), create_collector(folder).poll()] == [5, 0]
    lines_df = create_collector(folder).read()
    assert lines_df.select("file_id").distinct().count() == 5
    assert_rows(lines_df.select("line"), [(line,) for line in ["new", *"1234"]])


def test_small_poll_runs_fewer_tasks_than_shuffle_partitions(
    spark, folder, inbox, settings
):
    settings("spark.sql.shuffle.partitions", 100)
    write_file(inbox / "0.txt", ["a"], second=0)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert create_collector(folder).poll() == 1
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = map(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages if stage) < 100


def test_lines_are_numbered_per_file_across_input_splits(folder, inbox, settings):
    expected = [(name, n, f"{name}{n}") for name in "ab" for n in range(1, 1001)]
    for name in "ab":
        write_file(
            inbox / name,
            [line for file_name, _, line in expected if file_name == name],
            second=0,
        )
    settings("spark.sql.files.maxPartitionBytes", 1000)
    assert create_collector(folder).poll() == 2
    assert_rows(
        create_collector(folder).read().select("file_name", "line_no", "line"), expected
    )


def test_small_files_are_packed_into_fewer_partitions(
    spark, folder, inbox, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "4m")
    parallelism = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    for n in range(10 * parallelism):
        write_file(inbox / f"{n}.txt", [str(n)], second=n)
    assert create_collector(folder).poll() == 10 * parallelism
    assert (
        0
        < len(list(tmp_path.glob("collected/lines/part=0/*.parquet")))
        <= 2 * parallelism
    )
    assert spark.conf.getAll == original_conf


def test_skips_file_deleted_during_ingestion(folder, inbox, monkeypatch):
    original_write = FolderCollector._write

    def delete_file_then_write(*args):
        (inbox / "0.txt").unlink(missing_ok=True)
        original_write(*args)

    for n in range(2):
        write_file(inbox / f"{n}.txt", [str(n)], second=n)
    monkeypatch.setattr(FolderCollector, "_write", delete_file_then_write)
    assert create_collector(folder).poll() == 1
    assert_rows(create_collector(folder).read().select("line"), [("1",)])
