"""Schemas and keys of the raw inputs shared by all jobs: broker records and text file lines."""

RECORD_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
    "msg_ts timestamp, ts_type int"
)
RECORD_KEY = ("topic", "msg_partition", "msg_offset")

LINE_SCHEMA = (
    "file_id bigint, line_no bigint, file_name string, file_ts timestamp, line string"
)
LINE_KEY = ("file_id", "line_no")

# Multi-folder input tags each line with its folder. Models fit on `training` and predict on `test`.
FOLDER_LINE_SCHEMA = f"{LINE_SCHEMA}, folder string"
TRAINING, TEST = "training", "test"
