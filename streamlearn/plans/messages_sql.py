"""DuckDB SQL equivalents of the jobs in `messages`."""

from streamlearn.plans.inputs_sql import LABELLED_LINES, MESSAGES

LANDED_MESSAGES = (
    f"SELECT * REPLACE (make_timestamp(epoch_us(msg_ts)) AS msg_ts) FROM ({MESSAGES})"
)

TOPIC_SNAPSHOT = f"""
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS records,
       count(*) FILTER (raw_text IS NULL) AS null_values,
       count(*) FILTER (reason IS NULL) AS valid_lines,
       count(*) FILTER (reason IS NULL AND label = 0) AS label_0_lines,
       count(*) FILTER (reason IS NULL AND label = 1) AS label_1_lines
FROM ({LABELLED_LINES})
GROUP BY topic, msg_partition
"""

PARSED_LABELLED_LINES = f"""
SELECT topic, msg_partition, msg_offset, label, words FROM ({LABELLED_LINES}) WHERE reason IS NULL
"""

REJECTED_LABELLED_LINES = f"""
SELECT topic, msg_partition, msg_offset, reason, raw_text
FROM ({LABELLED_LINES})
WHERE reason IS NOT NULL
"""

PUBLISHED_LINES = """
SELECT id, label || ';' || replace(words, ';', ' ') AS line
FROM labelled_texts
WHERE label >= 0 AND words IS NOT NULL
"""
