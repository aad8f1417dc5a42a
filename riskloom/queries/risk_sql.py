"""The results of ``riskloom.queries.risk`` in DuckDB SQL."""

from riskloom.queries.profiling_sql import histogram_sql
from riskloom.queries.shared_sql import DAY, HOUR, HOUR_GROUP, WITH_CELLS, WITH_PAYMENTS

CLASS_BALANCE = """
SELECT is_fraud, count(*) AS n_rows, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct_of_rows
FROM train_transaction GROUP BY is_fraud"""

MEAN_BY_TARGET = f"""{WITH_CELLS}
SELECT column_name, label AS is_fraud, count(number) AS n_values, avg(number) AS mean_value
FROM train_cells JOIN train_profile USING (column_name) WHERE role = 'numeric' GROUP BY ALL"""

TARGET_RATE = f"""{WITH_CELLS}
SELECT column_name, level, count(*) AS n_rows, avg(label) AS fraud_rate
FROM train_cells
WHERE level IS NOT NULL AND column_name IN ('product_cd', 'card4', 'card6', 'p_emaildomain',
    'r_emaildomain', 'device_info', 'v12', 'v36', 'v53')
GROUP BY ALL"""

TARGET_CROSSTAB = f"""{WITH_PAYMENTS}
SELECT column_name, level, count(*) FILTER (is_fraud = 0) AS n_honest,
    count(*) FILTER (is_fraud = 1) AS n_fraud
FROM (
    SELECT is_fraud, ({DAY})::VARCHAR AS day, ({HOUR})::VARCHAR AS hour, product_cd, device_type
    FROM train
) UNPIVOT (level FOR column_name IN (day, hour, product_cd, device_type))
GROUP BY ALL"""

_REGIONS = """(
    SELECT if(is_fraud = 1, 'train_fraud', 'train_honest') AS group_name, addr1
    FROM train_transaction WHERE addr1 IS NOT NULL
    UNION ALL SELECT 'test', addr1 FROM test_transaction WHERE addr1 IS NOT NULL
)"""

DENSITY_BY_CLASS = f"""
WITH curves AS (
    SELECT group_name, stddev_samp(addr1) * pow(count(*), -0.2) AS h, min(addr1) AS low,
        max(addr1) AS high, unnest(range(200))::INT AS point_no
    FROM {_REGIONS} GROUP BY group_name HAVING count(DISTINCT addr1) > 1
),
grid AS (SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS grid_value FROM curves)
SELECT group_name, point_no, grid_value, h AS bandwidth,
    avg(exp(-pow((grid_value - addr1) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN {_REGIONS} USING (group_name) GROUP BY ALL"""

REGION_HISTOGRAM_BY_CLASS = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY group_name) / (bin_high - bin_low) AS density
FROM ({histogram_sql(_REGIONS, "group_name", "addr1", 50)})"""

TOP_RISK_DOMAINS = """
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY avg(is_fraud) DESC, mail_domain)::INT
        AS risk_rank,
    mail_domain, count(*) AS n_rows, avg(is_fraud) AS fraud_rate
FROM train_transaction UNPIVOT (mail_domain FOR column_name IN (p_emaildomain, r_emaildomain))
GROUP BY column_name, mail_domain QUALIFY risk_rank <= 12"""

DEVICE_RANK_SLICE = f"""{WITH_PAYMENTS},
ranked AS (
    SELECT row_number() OVER (ORDER BY avg(is_fraud) DESC, device_info) - 1 AS rank_position,
        device_info, count(*) AS n_rows, avg(is_fraud) AS fraud_rate
    FROM train WHERE device_info IS NOT NULL GROUP BY device_info
)
SELECT 'slice' AS selection, * FROM ranked WHERE rank_position BETWEEN 410 AND 419
UNION ALL
(SELECT 'first_all_fraud', * FROM ranked WHERE fraud_rate = 1 ORDER BY rank_position LIMIT 1)"""

DEVICE_HOUR_RISK = f"""{WITH_PAYMENTS}
SELECT *, row_number() OVER (ORDER BY fraud_rate DESC, device_type, hour_group)::INT AS risk_rank
FROM (
    SELECT coalesce(device_type, '-9999') AS device_type, {HOUR_GROUP} AS hour_group,
        count(*) AS n_rows, avg(is_fraud) AS fraud_rate
    FROM train GROUP BY 1, 2
)"""
