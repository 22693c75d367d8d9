from threading import Event

import pytest
from pyspark.ml.classification import LogisticRegression

from streamlearn.operators.classifier import ClassifierSettings
from streamlearn.sources.tables import Tables
from streamlearn.storage.registry import ModelRegistry
from streamlearn.streaming.job import StreamJob
from streamlearn.streaming.retraining import (
    BackgroundFits,
    Retrainer,
    Schedule,
    serve_by_round,
)
from tests.compare import assert_rows
from tests.made_up_tables import FIRST_ROUND, OPPOSITE_LABEL_RECORDS, write_records


def create_retrainer(folder, schedule=Schedule()):
    source = Tables(folder.spark, folder.path).training_messages
    return Retrainer(
        source, folder / "models", schedule, ClassifierSettings(max_iterations=3)
    )


def test_predictions_alternate_with_training_topic_across_restart(
    spark, folder, tmp_path
):
    write_records(tmp_path, "training_messages", OPPOSITE_LABEL_RECORDS)
    job = StreamJob(folder / "job")
    for seconds in ([0, 30], [-500, 29, 60]):
        write_records(
            tmp_path, "input_messages", [("input", "river", n) for n in seconds]
        )
        records_df = Tables(spark, folder.path).input_messages.stream()
        serve_by_round(records_df, create_retrainer(folder), job).awaitTermination()
    expected_even = ("topic-0", 1)
    expected_odd = ("topic-1", 0)
    assert_rows(
        job.output.read().select("msg_offset", "train_topic", "prediction"),
        [
            (0, *expected_even),
            (1, *expected_odd),
            (2, None, None),
            (3, *expected_even),
            (4, *expected_even),
        ],
    )
    assert_rows(
        create_retrainer(folder).quarantine.read().select("reason"), [("no_separator",)]
    )


def test_single_class_round_keeps_previous_model(folder, tmp_path):
    lines = [
        ("topic-0", "1;river", -1),
        ("topic-0", "0;engine", -1),
        ("topic-1", "1;engine", -1),
    ]
    write_records(tmp_path, "training_messages", lines)
    versions = create_retrainer(folder).versions_for([FIRST_ROUND - 1, FIRST_ROUND + 1])
    assert versions == {FIRST_ROUND - 1: None, FIRST_ROUND + 1: FIRST_ROUND}


def test_recent_rounds_limits_training_window(folder, tmp_path):
    lines = [
        ("0;river", -60.001),
        ("1;river", -60),
        ("0;engine", -0.001),
        ("1;lake", 0),
    ]
    write_records(tmp_path, "training_messages", [("topic-0", *line) for line in lines])
    retrainer = create_retrainer(folder, Schedule(["topic-0"], recent_rounds=2))
    rounds = [FIRST_ROUND, FIRST_ROUND + 2]
    assert retrainer.versions_for(rounds) == dict.fromkeys(rounds, FIRST_ROUND)
    assert_rows(
        retrainer.log().select("train_rows", "status"), [(2, "fitted"), (1, "kept")]
    )


def test_rounds_with_identical_training_data_reuse_fitted_model(
    folder, tmp_path, monkeypatch
):
    fit_calls = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fit_calls.append(1) or original_fit(*args),
    )
    write_records(tmp_path, "training_messages", OPPOSITE_LABEL_RECORDS)
    rounds = list(range(FIRST_ROUND, FIRST_ROUND + 6))
    create_retrainer(folder).run(rounds)
    assert create_retrainer(folder).registry.versions() == rounds
    assert len(fit_calls) == 2


def test_retraining_resumes_at_first_unlogged_round(folder, tmp_path, monkeypatch):
    original_publish = ModelRegistry.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError

    write_records(
        tmp_path,
        "training_messages",
        [*OPPOSITE_LABEL_RECORDS, ("topic-1", "1;wheel", 1)],
    )
    create_retrainer(folder).catch_up(last_round=FIRST_ROUND)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ModelRegistry, "publish", publish_then_fail)
        create_retrainer(folder).catch_up()
    assert create_retrainer(folder).log().count() == 1

    create_retrainer(folder).catch_up()
    log_df = (
        create_retrainer(folder)
        .log()
        .select("round_id", "train_rows", "skipped_rows", "status")
    )
    assert_rows(
        log_df, [(FIRST_ROUND, 2, 1, "fitted"), (FIRST_ROUND + 1, 3, 0, "fitted")]
    )
    assert create_retrainer(folder).registry.versions() == [
        FIRST_ROUND,
        FIRST_ROUND + 1,
    ]


def test_round_hashes_incrementally_and_trains_on_all_records(spark, folder, tmp_path):
    write_records(tmp_path, "training_messages", OPPOSITE_LABEL_RECORDS)
    create_retrainer(folder).run([FIRST_ROUND])
    write_records(
        tmp_path, "training_messages", [("topic-0", "1;lake", -99), ("topic-0", "x", 5)]
    )
    for round_id in (FIRST_ROUND + 2, FIRST_ROUND + 4):
        create_retrainer(folder).run([round_id])
    hashed_df = spark.read.parquet((folder / "models" / "hashed_lines").path)
    assert_rows(hashed_df.groupBy("part").count(), [(0, 5), (1, 2)])
    assert_rows(create_retrainer(folder).log().select("train_rows"), [(2,), (3,), (3,)])
    assert create_retrainer(folder).quarantine.read().count() == 2


def test_background_fit_does_not_block_serving(spark, folder, tmp_path, monkeypatch):
    fit_allowed = Event()
    original_fit = LogisticRegression.fit
    write_records(tmp_path, "training_messages", OPPOSITE_LABEL_RECORDS)
    retrainer = create_retrainer(folder)
    job = StreamJob(folder / "job")
    retrainer.run([FIRST_ROUND])
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fit_allowed.wait(90) and original_fit(*args),
    )
    for _ in ("during the fit", "after it"):
        write_records(tmp_path, "input_messages", [("input", "river", 30)])
        with BackgroundFits(retrainer) as background_fits:
            records_df = Tables(spark, folder.path).input_messages.stream()
            serve_by_round(
                records_df, retrainer, job, background_fits
            ).awaitTermination()
            fit_allowed.set()
    output_df = job.output.read().select("msg_offset", "train_topic")
    assert_rows(output_df, [(0, "topic-0"), (1, "topic-1")])
