"""DuckDB SQL equivalents of the jobs in `text_features`."""

from streamlearn.plans.inputs_sql import (
    LABELLED_LINES,
    MESSAGES,
    token_hash_ctes,
    tokens,
)

TOKENIZED_TEXTS = f"SELECT id, {tokens('text')} AS tokens FROM unlabelled_texts"

TERM_COUNTS = f"""
WITH {token_hash_ctes(f"SELECT * FROM ({LABELLED_LINES}) WHERE reason IS NULL")}
SELECT topic, msg_partition, msg_offset, bucket_no, label, tf FROM texts JOIN terms USING (text_no)
"""

FEATURE_VECTORS = f"""
WITH {token_hash_ctes(MESSAGES)}
SELECT topic, msg_partition, msg_offset,
       coalesce(list(bucket_no ORDER BY bucket_no) FILTER (tf > 0), []) AS bucket_nos,
       coalesce(list(CAST(tf AS DOUBLE) ORDER BY bucket_no) FILTER (tf > 0), []) AS counts
FROM texts LEFT JOIN terms USING (text_no)
WHERE words IS NOT NULL
GROUP BY topic, msg_partition, msg_offset
"""

BUCKET_STATISTICS = f"""
WITH {token_hash_ctes("SELECT * FROM labelled_texts WHERE label IN (0, 1) AND words IS NOT NULL")},
sums AS (
    SELECT CAST(range AS INT) AS bucket_no, count(tf) AS used_rows,
           count(*) FILTER (label = 1) AS positive_rows, coalesce(sum(tf), 0) AS total,
           coalesce(sum(tf * tf), 0) AS squares, (SELECT count(*) FROM texts) AS n
    FROM range(1000) LEFT JOIN (terms JOIN texts USING (text_no)) ON range = bucket_no
    GROUP BY range
)
SELECT bucket_no, used_rows, positive_rows, total / nullif(n, 0) AS mean_count,
       sqrt((n * squares - total * total) / nullif(n * (n - 1), 0)) AS std_count
FROM sums
"""

BUCKET_COLLISIONS = f"""
WITH {token_hash_ctes(MESSAGES)},
widths AS (SELECT unnest([1000, 16384, 262144]) AS num_buckets),
vocabulary AS (SELECT hash, count(*) AS uses FROM occurrences GROUP BY token, hash),
loads AS (
    SELECT num_buckets, count(*) AS load, sum(uses) - max(uses) AS displaced
    FROM (SELECT *, unnest((SELECT list(num_buckets) FROM widths)) AS num_buckets FROM vocabulary)
    GROUP BY num_buckets, (hash % num_buckets + num_buckets) % num_buckets
)
SELECT num_buckets, CAST(coalesce(sum(load), 0) AS BIGINT) AS distinct_tokens,
       count(load) AS used_buckets, coalesce(max(load), 0) AS max_load,
       CAST(coalesce(sum(displaced), 0) AS BIGINT) AS displaced
FROM widths LEFT JOIN loads USING (num_buckets)
GROUP BY num_buckets
"""
