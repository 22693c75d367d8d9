"""End-to-end tests for each CLI command, from arguments to output tables."""

import time
from threading import Timer

import numpy as np
import pytest

from streamlearn.cli import build_parser, main, texts
from streamlearn.cli.options import open_message_source
from streamlearn.models import BucketModel
from streamlearn.sources.messages import KafkaMessageSource
from streamlearn.storage.registry import ModelRegistry
from streamlearn.storage.saved_models import load_definition
from streamlearn.streaming.job import StreamJob
from streamlearn.streaming.landing import read_landed_messages
from tests.brute_force import run_gradient_descent, sigmoid
from tests.compare import assert_rows
from tests.made_up_tables import (
    OPPOSITE_LABEL_RECORDS,
    START_EPOCH_SECONDS,
    at,
    write_file,
    write_records,
    write_table,
)

EXAMPLES = [(1, 1, "river lake"), (2, 0, "engine wheel"), (3, None, "no label")]
FOLDER_ARGS = "--training-folder ~/training --test-folder ~/test"
INPUT_ARGS = "--source ~/input_messages.parquet --job ~/job"


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""
    return lambda command_line: main(
        [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
    )


@pytest.fixture
def job(folder):
    return StreamJob(folder / "job")


def test_serve_reuses_initial_model_after_restart(command, job, tmp_path):
    write_table(tmp_path, "labelled_texts", EXAMPLES)
    for text in ("River", "engine"):
        write_records(
            tmp_path, "input_messages", [("hello", text, 0), ("other", text, 0)]
        )
        command(
            f"serve {INPUT_ARGS} --training ~/labelled_texts.parquet --max-iterations 3 --once"
        )
        write_table(tmp_path, "labelled_texts", [(4, 1, "engine")] * 20)
    assert_rows(job.output.read().select("msg_offset", "prediction"), [(0, 1), (2, 0)])


def test_serve_start_latest_skips_existing_messages(command, job, tmp_path):
    write_table(tmp_path, "labelled_texts", EXAMPLES)
    for second in (0, -99):
        write_records(tmp_path, "input_messages", [("hello", "river", second)])
        command(
            f"serve {INPUT_ARGS} --training ~/labelled_texts.parquet --start latest --once"
        )
    assert_rows(job.output.read().select("msg_offset"), [(1,)])


def test_serve_reports_missing_label(command, tmp_path):
    write_table(tmp_path, "labelled_texts", EXAMPLES[1:])
    write_records(tmp_path, "input_messages", [("hello", "river", 0)])
    with pytest.raises(SystemExit, match="none of the 1 usable rows has label 1"):
        command(f"serve {INPUT_ARGS} --training ~/labelled_texts.parquet")


def test_retrain_and_serve_stops_after_configured_rounds(command, job, tmp_path):
    write_records(
        tmp_path, "input_messages", [*OPPOSITE_LABEL_RECORDS, ("input", "river", 0)]
    )
    topic_args = "--training-topics topic-1 topic-0"
    command(
        f"retrain-and-serve {INPUT_ARGS} {topic_args} --max-iterations 3 --round-seconds 2 --rounds 2"
    )
    assert_rows(job.output.read().select("train_topic", "prediction"), [("topic-1", 0)])
    assert not job.folder.spark.streams.active


def test_serve_published_uses_models_from_retrain(command, job, tmp_path):
    write_records(tmp_path, "training_messages", OPPOSITE_LABEL_RECORDS)
    command(
        "retrain --source ~/training_messages.parquet --models ~/models --buckets 64 --once"
    )
    write_records(
        tmp_path,
        "input_messages",
        [("input", "river", time.time() - START_EPOCH_SECONDS)],
    )
    command(f"serve-published {INPUT_ARGS} --models ~/models --buckets 64 --once")
    assert_rows(job.output.read().select("prediction"), [(1,)])


def test_live_retraining_starts_at_current_round(command, folder, tmp_path):
    write_records(tmp_path, "training_messages", OPPOSITE_LABEL_RECORDS)
    start_time = time.time()
    source_args = "--source ~/training_messages.parquet"
    command(
        f"retrain {source_args} --models ~/models --max-iterations 2 --run-seconds 0"
    )
    (version,) = ModelRegistry(folder / "models").versions()
    assert start_time // 30 <= version <= time.time() // 30


def test_score_socket_with_fake_socket_source(
    command, job, folder, tmp_path, monkeypatch
):
    def fake_socket_lines(spark, host, port):
        return spark.readStream.text(f"{tmp_path}/{host}-{port}").toDF("words")

    monkeypatch.setattr(texts, "socket_lines", fake_socket_lines)
    write_file(tmp_path / "localhost-7" / "0.txt", ["one", "two words"], second=0)
    ModelRegistry(folder / "models", buckets=1).publish(
        BucketModel(-1.5, [1.0], version=3)
    )
    command("score-socket --port 7 --models ~/models --buckets 1 --job ~/job --once")
    assert_rows(
        job.output.read().drop("p_positive"), [("one", 3, 0), ("two words", 3, 1)]
    )


def test_fit_and_score(command, job, folder, tmp_path):
    write_table(tmp_path, "labelled_texts", EXAMPLES)
    write_table(tmp_path, "unlabelled_texts", [(1, "lake"), (2, "wheel"), (3, None)])
    command(
        "fit-and-score --training ~/labelled_texts.parquet --texts ~/unlabelled_texts.parquet "
        "--model-folder ~/model --definition-folder ~/definition --job ~/job --max-iterations 4"
    )
    assert_rows(
        job.output.read().select("id", "prediction"), [(1, 1), (2, 0), (3, None)]
    )
    assert load_definition(folder / "definition").getStages()[-1].getMaxIter() == 4


def test_published_lines_can_be_inspected_and_landed(command, job, tmp_path, capsys):
    write_table(tmp_path, "labelled_texts", EXAMPLES)
    command(
        "publish --table ~/labelled_texts.parquet --destination ~/records --topic lessons "
        "--quarantine ~/quarantine"
    )
    command("inspect-topics --source ~/records")
    assert "lessons" in capsys.readouterr().out
    command("land --source ~/records --job ~/job --once")
    assert_rows(
        read_landed_messages(job).select("words"),
        [("1;river lake",), ("0;engine wheel",)],
    )


def test_cluster_resumes_and_reads_reused_file_name(command, job, tmp_path):
    write_table(
        tmp_path, "start_centres", [("two", 0, [-1.0], 0.5), ("two", 1, [1.0], 0.5)]
    )
    cluster_args = "--dimension 1 --centres ~/start_centres.parquet two --decay 0 --job ~/job --once"
    for second, vectors in ((0, ["[-4]", "[6]", "[8]"]), (5, ["[0]", "[20]", "cut ["])):
        write_file(tmp_path / "training" / "0.txt", vectors, second)
        write_file(tmp_path / "test" / "0.txt", [f"({second}, [5])"], second + 1)
        command(f"cluster {FOLDER_ARGS} {cluster_args}")
    scored_df = job.output.read().select("label", "cluster_no", "squared_distance")
    assert_rows(scored_df, [(0, 1, 4), (5, 0, 25)])
    assert_rows(job.quarantine.read().select("folder", "line"), [("training", "cut [")])


def test_linear_processes_files_added_while_running(command, job, tmp_path):
    write_file(tmp_path / "later" / "0.txt", ["(2,[1])"], second=0)
    arrival_timer = Timer(
        1, (tmp_path / "later" / "0.txt").rename, [tmp_path / "test" / "0.txt"]
    )
    (tmp_path / "test").mkdir()
    write_file(tmp_path / "training" / "0.txt", ["(2,[1])", "(4,[2])"], second=0)
    arrival_timer.start()
    command(
        f"linear {FOLDER_ARGS} --dimension 1 --steps 7 --step-size 0.2 --job ~/job --run-seconds 2"
    )
    (weight,) = run_gradient_descent(
        np.zeros(1), np.array([[1], [2]]), np.array([2, 4]), steps=7, size=0.2
    )
    assert_rows(job.output.read().select("prediction"), [(weight,)])


def test_logistic(command, job, tmp_path):
    write_file(
        tmp_path / "training" / "0.txt", ["(1,[1])", "(0,[-2])", "(2,[9])"], second=0
    )
    write_file(tmp_path / "test" / "0.txt", ["(1,[1])"], second=0)
    command(f"logistic {FOLDER_ARGS} --dimension 1 --steps 3 --job ~/job --once")
    (weight,) = run_gradient_descent(
        np.zeros(1), np.array([[1], [-2]]), np.array([1, 0]), 3, logistic=True
    )
    assert_rows(job.output.read().select("p_positive"), [(sigmoid(weight),)])
    assert_rows(job.quarantine.read().select("reason"), [("bad_label",)])


def test_run_writes_builtin_job_output(spark, command, folder, tmp_path):
    write_table(tmp_path, "unlabelled_texts", [(1, "A  b")])
    command("run tokenize_texts ~ --output ~/tokens")
    assert_rows(spark.read.parquet((folder / "tokens").path), [(1, ["a", "", "b"])])


def test_kafka_url_resolves_to_kafka_source(spark):
    command_line = "land --source kafka://a:9092,b:9092 --kafka-option maxOffsetsPerTrigger 9 --job job"
    options = build_parser().parse_args(command_line.split())
    expected = KafkaMessageSource(spark, "a:9092,b:9092", {"maxOffsetsPerTrigger": "9"})
    assert open_message_source(spark, options.source, options) == expected
