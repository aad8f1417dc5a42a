"""The results of ``riskloom.queries.reduction`` in DuckDB SQL."""

from riskloom.queries.shared_sql import WITH_CELLS

STANDARDIZE_V_BLOCK = rf"""{WITH_CELLS},
block AS (
    SELECT split_name, row_id, column_name, coalesce(number, -9999) AS v
    FROM cells WHERE regexp_full_match(column_name, 'v\d+')
),
scales AS (
    SELECT column_name, avg(v) AS centre, if(min(v) = max(v), 1, stddev_pop(v)) AS deviation
    FROM block WHERE split_name = 'train' GROUP BY column_name
)
SELECT split_name, row_id AS transaction_id, max(z) FILTER (column_name = 'v1') AS z_v1,
    max(z) FILTER (column_name = 'v12') AS z_v12, max(z) FILTER (column_name = 'v281') AS z_v281,
    max(z) FILTER (column_name = 'v305') AS z_v305, sqrt(sum(z * z)) AS z_norm
FROM (SELECT *, (v - centre) / deviation AS z FROM block JOIN scales USING (column_name))
GROUP BY split_name, row_id"""
