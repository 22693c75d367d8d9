"""DuckDB reference queries for the single-pass jobs in `clustering`."""

from streamlearn.plans.inputs_sql import POINTS, VECTORS


def _cluster_assignment_sql(lines_sql: str, set_name: str) -> str:
    return f"""
    SELECT lines.*, cluster_no,
           list_sum([(features[i] - centre[i]) ** 2 FOR i IN [1, 2, 3]]) AS squared_distance
    FROM ({lines_sql}) lines JOIN start_centres ON set_name = '{set_name}' AND reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, line_no ORDER BY squared_distance, cluster_no) = 1
    """


ASSIGNED_POINTS = f"""
SELECT file_id, line_no, label, cluster_no, squared_distance FROM ({_cluster_assignment_sql(POINTS, "wide")})
"""

BATCH_PREVIEWS = f"""
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY file_id, line_no) AS INT) AS rank_no,
       file_id, line_no, label, cluster_no
FROM ({_cluster_assignment_sql(POINTS, "near")})
QUALIFY rank_no <= 12
"""

REVIVED_CLUSTERS = f"""
WITH moved AS (
    SELECT cluster_no, count(features) AS points,
           IF(points = 0, centre, [avg(features[1]), avg(features[2]), avg(features[3])]) AS mean
    FROM start_centres LEFT JOIN ({_cluster_assignment_sql(VECTORS, "stray")}) USING (cluster_no)
    WHERE set_name = 'stray'
    GROUP BY cluster_no, centre
),
judged AS (
    SELECT *, first(mean) OVER heaviest_first AS heavy,
           (min(points) OVER () + max(points) OVER ()) / 2 AS half,
           CASE WHEN min(points) OVER () >= 1e-8 * max(points) OVER () THEN 0
                WHEN row_number() OVER heaviest_first = 1 THEN 1
                WHEN row_number() OVER (ORDER BY points, cluster_no) = 1 THEN -1
                ELSE 0 END AS side
    FROM moved
    WINDOW heaviest_first AS (ORDER BY points DESC, cluster_no)
)
SELECT cluster_no, centre[1] AS x, centre[2] AS y, centre[3] AS z,
       IF(side = 0, points, half) AS weight, points, ['revived', 'plain', 'split'][side + 2] outcome
FROM (
    SELECT *, IF(side = 0, mean, [c + side * 1e-14 * greatest(abs(c), 1) FOR c IN heavy]) AS centre
    FROM judged
)
"""
