import pytest
from pyspark.sql import functions as F

from streamlearn.storage.locations import create_run_folder, get_shared_folder
from streamlearn.storage.scores import ScoreTable
from streamlearn.storage.tables import AppendTable, KeyedTable
from tests.compare import assert_rows


def test_append_is_idempotent_per_part(spark, folder):
    table = AppendTable(folder)
    for start, part in [(0, 0), (10, 1), (20, 1)]:
        table.append(spark.range(start, start + 2), part)
    assert_rows(AppendTable(folder).read(), [(0,), (1,), (10,), (11,)])


def test_failed_append_commits_no_partial_data(spark, folder):
    def yield_chunk_then_fail():
        yield spark.range(5, 9)
        raise ConnectionError

    table = AppendTable(folder)
    table.append(spark.range(1))
    with pytest.raises(ConnectionError):
        table.append(yield_chunk_then_fail())
    assert table.parts() == [0]
    assert_rows(table.read(), [(0,)])


def test_upserts_accumulate_across_snapshots_and_ignore_replays(spark, folder):
    def sum_uses_by_id(df):
        return df.groupBy("id").agg(F.sum("uses").alias("uses"))

    table = KeyedTable(folder, sum_uses_by_id, snapshot_every=2)
    for version in (0, 1, 1, 2, 0, 3):
        table.upsert(spark.range(version + 1).selectExpr("id", "1L AS uses"), version)
    assert folder.names() == ["change=1", "change=3", "snapshot=0", "snapshot=2"]
    assert_rows(table.read(), [(0, 4), (1, 3), (2, 2), (3, 1)])


def test_merge_updates_scores_only_for_newer_model_versions(spark, folder):
    def create_scores_df(version, prediction, offset_range):
        return spark.range(*offset_range).selectExpr(
            "'input' AS topic",
            "0 AS msg_partition",
            "id AS msg_offset",
            f"{version}L AS model_version",
            "0.5D AS p_positive",
            f"{prediction}D AS prediction",
        )

    table = ScoreTable(folder)
    for update in [(2, 0, (0, 2)), (3, 1, (1, 3)), (3, 1, (1, 3)), (1, 1, (0, 4))]:
        table.merge(create_scores_df(*update))
    merged_df = table.read().select(
        "msg_offset", "model_version", "prediction", "previous_prediction"
    )
    assert_rows(
        merged_df, [(0, 2, 0, None), (1, 3, 1, 0), (2, 3, 1, None), (3, 1, 1, None)]
    )


def test_run_folders_are_created_under_session_checkpoint_dir(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", folder.path)
    assert get_shared_folder(session).path == folder.path
    assert create_run_folder(session, "job").path.startswith(f"{folder.path}/job-")
    assert (
        create_run_folder(session, "job").path != create_run_folder(session, "job").path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
