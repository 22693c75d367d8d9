import pytest

from streamlearn.models import BucketModel
from streamlearn.sources.tables import Tables
from streamlearn.streaming.job import StreamJob
from streamlearn.streaming.landing import land_messages, read_landed_messages
from tests.compare import assert_rows
from tests.made_up_tables import at, write_records, write_table

MODEL = BucketModel(-1.5, [1.0] * 1000, version=1)


@pytest.fixture
def tables(spark, folder):
    return Tables(spark, folder.path)


def write_input_messages(tmp_path, *values):
    write_records(
        tmp_path, "input_messages", [("input", value, 10) for value in values]
    )


def commit_model(tmp_path, version):
    write_table(tmp_path, "model_weights", [(version, 0, 1.0)], files=1)
    write_table(tmp_path, "model_log", [(version, "topic-0", 0.0, at(0))], files=1)


def test_landing_resumes_and_partitions_by_topic(tables, folder, tmp_path):
    job = StreamJob(folder / "job")
    for topic in ("a", "b"):
        write_records(
            tmp_path, "input_messages", [(topic, "Text ", 0), (topic, None, 1)]
        )
        land_messages(tables.input_messages.stream(), job).awaitTermination()
    assert (job.folder / "messages").names() == ["topic=a", "topic=b"]
    expected = [(topic, words) for topic in "ab" for words in ("Text ", None)]
    assert_rows(read_landed_messages(job).select("topic", "words"), expected)
