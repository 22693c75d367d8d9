"""DuckDB SQL equivalents of the jobs in `lines`."""

from streamlearn.plans.inputs_sql import (
    BINARY_POINTS,
    POINTS,
    REGRESSION_POINTS,
    VECTORS,
)

FILES_BY_BATCH = f"""
SELECT folder, batch_id, count(DISTINCT file_id) AS file_count, count(*) AS line_count,
       count(*) FILTER (reason IS NULL) AS valid_lines
FROM (
    SELECT 'training' AS folder, batch_id, file_id, reason FROM ({VECTORS})
    UNION ALL SELECT 'test', batch_id, file_id, reason FROM ({POINTS})
)
GROUP BY folder, batch_id
"""

PARSED_VECTORS = (
    f"SELECT file_id, line_no, features FROM ({VECTORS}) WHERE reason IS NULL"
)

PARSED_POINTS = (
    f"SELECT file_id, line_no, label, features FROM ({POINTS}) WHERE reason IS NULL"
)

REJECTED_NUMERIC_LINES = f"""
SELECT * FROM (
    SELECT 'vector_lines' AS feed, file_id, line_no, reason, line FROM ({VECTORS})
    UNION ALL SELECT 'point_lines', file_id, line_no, reason, line FROM ({POINTS})
    UNION ALL SELECT 'regression_lines', file_id, line_no, reason, line FROM ({REGRESSION_POINTS})
    UNION ALL SELECT 'binary_lines', file_id, line_no, reason, line FROM ({BINARY_POINTS})
)
WHERE reason IS NOT NULL
"""
