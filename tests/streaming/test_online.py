"""Test that online model states match an uninterrupted run, regardless of batching or restarts."""

import math
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from streamlearn.operators.kmeans import (
    DecayConfig,
    OnlineKMeans,
    init_clusters_from_centres,
)
from streamlearn.operators.linear_models import OnlineLinearRegression
from streamlearn.plans import clustering, online_regression
from streamlearn.plans.inputs import read_line_stream
from streamlearn.sources.tables import Tables
from streamlearn.storage.journal import BatchJournal
from streamlearn.storage.states import StateHistory
from streamlearn.streaming.job import StreamJob
from streamlearn.streaming.online import OnlineModel, serve_latest_state
from tests.brute_force import get_state_as_of, descent_history, kmeans_history
from tests.compare import assert_rows
from tests.dataset import Dataset
from tests.made_up_tables import at, write_synthetic_tables, write_table

CENTRES = [[-1.0, 0.0, 0.0], [1.0, 0.0, 0.0]]


def write_vector_files(tmp_path, *files):
    """Append two vectors and one truncated line for each (file_id, second) tuple."""
    lines = [
        (file_id, line_no, "0.txt", at(second), line)
        for file_id, second in files
        for line_no, line in enumerate(
            [f"[-9,{file_id},1]", f"[9,2,{file_id}]", "[1,"], 1
        )
    ]
    write_table(tmp_path, "vector_lines", lines)


def train(folder):
    learner = OnlineKMeans(
        init_clusters_from_centres(CENTRES, weight=1), DecayConfig(0.5)
    )
    model = OnlineModel(learner, StreamJob(folder / "job"))
    model.train(read_line_stream(Tables(folder.spark, folder.path), "vector_lines"))
    return model


def assert_matches_uninterrupted_run(model, tmp_path):
    points = {row.key: row for row in Dataset(tmp_path).points("vector_lines")}.values()
    history = kmeans_history(CENTRES, [1, 1], points, lambda _: 0.5)
    expected = [
        (state_no, batch_id, centre, weight)
        for state_no, (batch_id, state) in enumerate(history.items(), 1)
        for centre, weight in zip(*state[:2])
    ]
    assert_rows(
        model.states.read().select("state_no", "batch_id", "centre", "weight"), expected
    )


def test_late_files_are_assigned_to_their_event_time_batch(folder, tmp_path):
    for files in ([(1, 0), (2, 10), (3, 15)], [(4, 5), (5, 11)], [(6, 12), (7, 20)]):
        write_vector_files(tmp_path, *files)
        model = train(folder)
    assert_matches_uninterrupted_run(model, tmp_path)
    assert_rows(
        model.job.quarantine.read().select("file_id"), [(n,) for n in range(1, 8)]
    )


def test_redelivered_lines_are_deduplicated(folder, tmp_path):
    for files in ([(1, 0), (2, 5)], [(2, 5)], [(2, 5), (3, 6)]):
        write_vector_files(tmp_path, *files)
        model = train(folder)
    assert_matches_uninterrupted_run(model, tmp_path)


def test_crash_between_batches_causes_no_data_loss_or_duplicates(
    folder, tmp_path, monkeypatch
):
    original_commit = StateHistory.commit
    attempts = count(1)

    def fail_on_third_commit(*args, **kwargs):
        if next(attempts) == 3:
            raise ConnectionError
        original_commit(*args, **kwargs)

    monkeypatch.setattr(StateHistory, "commit", fail_on_third_commit)
    write_vector_files(tmp_path, (1, 5))
    train(folder)
    write_vector_files(tmp_path, (2, 0), (3, 10))
    with pytest.raises(ConnectionError):
        train(folder)
    model = train(folder)
    assert_matches_uninterrupted_run(model, tmp_path)
    assert model.job.quarantine.read().count() == 3


def test_scoring_job_reloads_latest_model_state(folder, tmp_path):
    write_vector_files(tmp_path, (1, 0))
    states = train(folder).states
    job = StreamJob(folder / "scoring", interval_seconds=0.1)
    write_table(
        tmp_path, "point_lines", [(1, 1, "0.txt", at(0), "(0,[1,2,3])")], files=1
    )
    points_df = read_line_stream(Tables(folder.spark, folder.path), "point_lines")
    query = serve_latest_state(points_df, states, lambda df, _: df, job)
    try:
        query.processAllAvailable()
        write_vector_files(tmp_path, (2, 5))
        train(folder)
        write_table(
            tmp_path, "point_lines", [(2, 1, "0.txt", at(0), "(0,[1,2,3])")], files=1
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.output.read().select("file_id", "state_no"), [(1, 1), (2, 2)])


def write_point_files(tmp_path, *files):
    """Write a separate single-point file for each (file_id, second, folder_name) tuple."""
    for file_id, second, folder_name in files:
        line = (
            file_id,
            1,
            "0.txt",
            at(second),
            f"({file_id},{[1, file_id / 8] * 4})",
            folder_name,
        )
        write_table(tmp_path, "regression_lines", [line], files=1)


def run_online_regression(folder):
    lines_df = read_line_stream(Tables(folder.spark, folder.path), "regression_lines")
    model = OnlineModel(OnlineLinearRegression(8), StreamJob(folder / "job"))
    train_test_df = lines_df.withColumn("is_training", lines_df.folder == "training")
    model.train_and_predict(train_test_df, ["file_id", "prediction"])
    return model


def compute_weight_history(tmp_path):
    points = {
        row.key: row for row in Dataset(tmp_path).points("regression_lines", "training")
    }
    return descent_history(points.values(), 8, steps=50)


def test_mid_batch_failure_does_not_change_predictions(
    folder, tmp_path, file_by_file, monkeypatch
):
    original_add = BatchJournal.add

    def fail_on_third_part(self, df, part):
        if part == 2:
            raise ConnectionError
        original_add(self, df, part)

    write_point_files(
        tmp_path, (1, 0, "test"), (2, 1, "training"), (3, 2, "training"), (4, 5, "test")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchJournal, "add", fail_on_third_part)
        run_online_regression(folder)
    expected = [
        (
            row.file_id,
            get_state_as_of(compute_weight_history(tmp_path), row.batch_id, None)
            @ row.features,
        )
        for row in Dataset(tmp_path).points("regression_lines", "test")
    ]
    assert_rows(run_online_regression(folder).job.output.read(), expected)


def test_linear_model_aggregates_each_row_once(folder, tmp_path, monkeypatch):
    file_ids_per_call = []
    original_sums_by_batch = OnlineLinearRegression.sums_by_batch

    def spy_sums_by_batch(self, df, batch_ids):
        file_ids_per_call.append(sorted(row.file_id for row in df.collect()))
        return original_sums_by_batch(self, df, batch_ids)

    monkeypatch.setattr(OnlineLinearRegression, "sums_by_batch", spy_sums_by_batch)
    write_point_files(tmp_path, *((n, 5 * n, "training") for n in range(1, 5)))
    run_online_regression(folder)
    write_point_files(tmp_path, (1, 5, "training"), (5, 6, "training"))
    states_df = (
        run_online_regression(folder).states.read().select("batch_id", "weights")
    )
    assert file_ids_per_call == [[1, 2, 3, 4], [5]]
    assert_rows(states_df, compute_weight_history(tmp_path).items())


def test_numeric_overflow_does_not_fail_job(spark, tmp_path):
    def create_lines(*entries):
        return [(n, 1, "0.txt", at(5 * n), *entry) for n, entry in enumerate(entries)]

    extreme_point = f"(1,{[1e300] * 8})"
    normal_point = f"(0,{[1] * 8})"
    points = create_lines(
        (extreme_point, "training"), (normal_point, "training"), (normal_point, "test")
    )
    write_synthetic_tables(
        tmp_path,
        vector_lines=create_lines(("[1e308,-1e308,0]",), ("[1,2,3]",)),
        point_lines=create_lines(("(0,[1,2,3])",)),
        regression_lines=points,
        binary_lines=points,
    )
    assert clustering.online_kmeans_train_and_predict(spark, str(tmp_path)).count() == 1
    linear_df = online_regression.online_linear_train_and_predict(spark, str(tmp_path))
    assert not math.isfinite(linear_df.first().prediction)
    logistic_df = online_regression.online_logistic_train_and_predict(
        spark, str(tmp_path)
    )
    assert logistic_df.first().p_positive == 1
