"""DuckDB reference queries for the `fitted_models` jobs whose models are fitted by aggregation."""

from streamlearn.plans.inputs_sql import MESSAGES, POINTS, VECTORS, decoded

SCALED_POINTS = f"""
WITH ranges AS (
    SELECT [min(features[1]), min(features[2]), min(features[3])] AS low,
           [max(features[1]), max(features[2]), max(features[3])] AS high
    FROM ({VECTORS})
    WHERE reason IS NULL
)
SELECT file_id, line_no, label,
       IF(low[1] IS NULL, NULL,
          [IF(high[i] = low[i], 0.5, (features[i] - low[i]) / (high[i] - low[i]))
           FOR i IN [1, 2, 3]]) AS scaled
FROM ({POINTS}) JOIN ranges ON reason IS NULL
"""

ONE_HOT_SENDERS = f"""
WITH categories AS (
    SELECT sender, row_number() OVER (ORDER BY count(*) DESC, sender) - 1 AS number
    FROM (SELECT {decoded("msg_key")} AS sender FROM training_messages WHERE msg_key IS NOT NULL)
    GROUP BY sender
)
SELECT topic, msg_partition, msg_offset, (SELECT count(*) + 1 FROM categories) AS vector_size,
       coalesce(number, (SELECT count(*) FROM categories)) AS hot_index
FROM ({MESSAGES}) LEFT JOIN categories USING (sender)
"""
