"""The results of ``riskloom.queries.cleaning`` in DuckDB SQL."""

from riskloom.queries.shared_sql import WITH_FENCES

OUTLIER_FENCES = f"""{WITH_FENCES}
SELECT split_name, column_name, tail_pct, low_fence, high_fence, count(side) > 0 AS has_outliers
FROM fenced WHERE column_name IN (SELECT column_name FROM train_profile WHERE role = 'numeric')
GROUP BY split_name, column_name, tail_pct, low_fence, high_fence"""

OUTLIER_ROWS = f"""{WITH_FENCES}
SELECT row_id AS transaction_id, column_name, number AS cell_value, side, fence FROM fenced
WHERE split_name = 'train' AND role = 'numeric' AND tail_pct = 5 AND side IS NOT NULL"""

OUTLIER_RATES = f"""{WITH_FENCES}
SELECT *, outlier_rank <= 20 AS in_top_20 FROM (
    SELECT column_name, count(side) AS n_outliers,
        100.0::DOUBLE * count(side) / count(*) AS outlier_pct,
        row_number() OVER (ORDER BY count(side) DESC, column_position)::INT AS outlier_rank
    FROM fenced WHERE split_name = 'train' AND role = 'numeric' AND tail_pct = 1
    GROUP BY column_name, column_position
)"""

CAP_OUTLIERS = f"""{WITH_FENCES}
SELECT split_name, row_id AS transaction_id, column_name, number AS old_value, fence AS new_value
FROM fenced
WHERE role = 'numeric' AND tail_pct = 1 AND side IS NOT NULL
    AND column_name NOT IN ('transaction_id', 'transaction_dt', 'transaction_amt')"""
