from streamlearn.plans import messages
from tests.brute_force import group_by_key, parse_labelled
from tests.compare import assert_rows


def test_land_message_stream(run, data):
    landed_df = run(messages.land_message_stream)
    assert all("/topic=" in file for file in landed_df.inputFiles())
    assert_rows(
        landed_df.selectExpr("* EXCEPT (msg_ts)", "unix_micros(msg_ts)"),
        [
            (*row.key, row.sender, row.words, row.msg_ts)
            for row in data.records("input_messages")
        ],
    )


def test_training_topic_snapshot(run, data):
    partitions = group_by_key(
        data.records("training_messages"), lambda row: row.key[:2]
    )
    expected = [
        (
            *partition,
            min(row.msg_offset for row in rows),
            max(row.msg_offset for row in rows),
            len(rows),
            sum(row.msg_value is None for row in rows),
            sum(row.reason is None for row in rows),
            sum(row.label == 0 for row in rows),
            sum(row.label == 1 for row in rows),
        )
        for partition, rows in partitions.items()
    ]
    assert_rows(run(messages.training_topic_snapshot), expected)


def test_parse_labelled_lines(run, data):
    valid_rows = [
        row for row in data.records("training_messages") if row.reason is None
    ]
    expected = [(*row.key, row.label, row.words) for row in valid_rows]
    assert_rows(run(messages.parse_labelled_lines), expected)


def test_reject_labelled_lines(spark, run, data):
    invalid_rows = [row for row in data.records("training_messages") if row.reason]
    rejected_df = run(messages.reject_labelled_lines)
    assert_rows(rejected_df, [(*row.key, row.reason, row.text) for row in invalid_rows])

    quarantine_df = spark.read.parquet(*rejected_df.inputFiles())
    stored_df = quarantine_df.select(
        "topic", "msg_partition", "msg_offset", "msg_value"
    )
    assert_rows(stored_df, [(*row.key, row.msg_value) for row in invalid_rows])


def test_publish_labelled_lines(run, data):
    rows = [
        row for row in data.rows("labelled_texts") if None not in (row.label, row.words)
    ]
    expected = [
        (r.id, f"{r.label};{r.words.replace(';', ' ')}") for r in rows if r.label >= 0
    ]
    assert_rows(run(messages.publish_labelled_lines), expected)
    assert all(parse_labelled(line)[0] is None for _, line in expected)
