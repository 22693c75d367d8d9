"""DuckDB SQL equivalents of the jobs in `published_models`."""

from streamlearn.plans.inputs_sql import (
    LABELLED_LINES,
    MESSAGES,
    token_hash_ctes,
    period,
)

OLDEST_VERSION = "(SELECT min(model_version) FROM model_log)"
LATEST_VERSION = "(SELECT max(model_version) FROM model_log)"


def scoring_ctes(source_query: str) -> str:
    """Extend `token_hash_ctes` with a `scores` CTE: one row per text and logged model version."""
    return f"""{token_hash_ctes(source_query)},
    sums AS (
        SELECT text_no, model_version, sum(coef * tf) AS total
        FROM terms JOIN model_weights USING (bucket_no)
        GROUP BY text_no, model_version
    ),
    scores AS (
        SELECT versioned.*, model_log.topic AS model_topic,
               IF(words IS NULL, NULL, intercept + coalesce(total, 0)) AS margin,
               1 / (1 + exp(-margin)) AS p_positive, CAST(margin > 0 AS DOUBLE) AS prediction
        FROM (
            SELECT *, unnest((SELECT list(model_version) FROM model_log)) AS model_version
            FROM texts
        ) versioned
        JOIN model_log USING (model_version)
        LEFT JOIN sums USING (text_no, model_version)
    )"""


SCORES_BY_COEFFICIENTS = f"""
WITH {scoring_ctes("SELECT id, text AS words FROM unlabelled_texts")}
SELECT id, model_version, margin, p_positive, prediction FROM scores WHERE model_version = {LATEST_VERSION}
"""

SCORES_BY_COMMITTED_MODEL = f"""
WITH {scoring_ctes(MESSAGES)}
SELECT served.msg_partition, served.msg_offset, model_version, p_positive, prediction
FROM (
    SELECT *, (SELECT max(model_version) FROM model_log WHERE committed_at <= msg_ts) model_version
    FROM texts
    WHERE topic = 'input' AND words IS NOT NULL
) served
LEFT JOIN scores USING (text_no, model_version)
"""

RESCORED_RECORDS = f"""
WITH {scoring_ctes(MESSAGES)},
earlier AS (
    SELECT * FROM scores
    WHERE words IS NOT NULL AND model_version = {OLDEST_VERSION}
      AND msg_ts < (SELECT max_by(committed_at, model_version) FROM model_log)
),
later AS (
    SELECT * FROM scores WHERE words IS NOT NULL AND model_version = {LATEST_VERSION} AND topic = 'input'
)
SELECT topic, msg_partition, msg_offset,
       coalesce(later.model_version, earlier.model_version) AS model_version,
       coalesce(later.p_positive, earlier.p_positive) AS p_positive,
       coalesce(later.prediction, earlier.prediction) AS prediction,
       IF(earlier.model_version < later.model_version, earlier.prediction, NULL)
           AS previous_prediction
FROM earlier FULL JOIN later USING (topic, msg_partition, msg_offset)
"""

SENDER_SCORES = f"""
WITH {scoring_ctes(MESSAGES)}
SELECT sender, count(*) AS records, count(*) FILTER (prediction = 1) AS positives,
       last(msg_offset ORDER BY msg_ts, msg_offset, msg_partition, topic) AS last_offset,
       last(p_positive ORDER BY msg_ts, msg_offset, msg_partition, topic) AS last_p_positive
FROM scores
WHERE sender IS NOT NULL AND words IS NOT NULL AND model_version = {LATEST_VERSION}
GROUP BY sender
"""

PREDICTION_RATES = f"""
WITH {scoring_ctes(MESSAGES)}
SELECT topic, {period("msg_ts", 30)} AS round_id, count(*) AS records,
       count(*) FILTER (words IS NULL) AS null_values,
       count(*) FILTER (prediction = 1) AS positives, avg(p_positive) AS mean_p_positive
FROM scores
WHERE model_version = {LATEST_VERSION}
GROUP BY topic, round_id
"""

CONFUSION_COUNTS = f"""
WITH {scoring_ctes(f"SELECT * FROM ({LABELLED_LINES}) WHERE reason IS NULL AND label IN (0, 1)")}
SELECT model_version,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
       avg(IF(margin > 40, margin, ln(1 + exp(margin))) - label * margin) AS log_loss
FROM model_log LEFT JOIN (SELECT * FROM scores WHERE topic = model_topic) USING (model_version)
GROUP BY model_version
"""

VERSION_DISAGREEMENT = f"""
WITH {scoring_ctes(f"SELECT * FROM ({MESSAGES}) WHERE words IS NOT NULL")},
changes AS (
    SELECT model_version, prediction - lag(prediction) OVER history AS turn,
           abs(p_positive - lag(p_positive) OVER history) AS change
    FROM scores
    WINDOW history AS (PARTITION BY text_no ORDER BY model_version)
),
swaps AS (
    SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS previous_version
    FROM model_log
    QUALIFY previous_version IS NOT NULL
)
SELECT model_version, previous_version, count(turn) AS records,
       count(*) FILTER (turn > 0) AS turned_positive, count(*) FILTER (turn < 0) AS turned_negative,
       avg(change) AS mean_change
FROM swaps LEFT JOIN changes USING (model_version)
GROUP BY model_version, previous_version
"""

TOP_WEIGHTED_BUCKETS = f"""
WITH {token_hash_ctes(MESSAGES)},
contents AS (
    SELECT bucket_no, CAST(sum(uses) AS BIGINT) AS total,
           list(token ORDER BY uses DESC, token)[:3] AS leaders
    FROM (SELECT bucket_no, token, count(*) AS uses FROM occurrences GROUP BY bucket_no, token)
    GROUP BY bucket_no
)
SELECT model_version, CAST(row_number() OVER strongest_first AS INT) AS rank_no, bucket_no, coef,
       coalesce(total, 0) AS occurrences, coalesce(leaders, []) AS top_tokens
FROM model_log JOIN model_weights USING (model_version) LEFT JOIN contents USING (bucket_no)
WINDOW strongest_first AS (PARTITION BY model_version ORDER BY abs(coef) DESC, bucket_no)
QUALIFY rank_no <= 20
"""
