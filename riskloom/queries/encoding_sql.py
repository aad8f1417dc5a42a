"""The results of ``riskloom.queries.encoding`` in DuckDB SQL."""

from riskloom.queries.shared_sql import WITH_CELLS, WITH_PAYMENTS

# ``levels`` lists the category levels of each string column after nulls are filled.
# ``dummies`` keeps the levels that get a one-hot column.
_WITH_DUMMIES = f"""{WITH_CELLS},
texts AS (
    SELECT * REPLACE (coalesce(level, '-9999') AS level) FROM cells WHERE data_type = 'string'
),
levels AS (
    SELECT *, count(*) FILTER (train_share > 0) OVER (PARTITION BY column_name) <= 20 AS has_few
    FROM (
        SELECT column_name, column_position, level,
            count(*) FILTER (split_name = 'train') / (SELECT count(*) FROM train) AS train_share,
            count(*) FILTER (split_name = 'test') / (SELECT count(*) FROM test) AS test_share
        FROM texts GROUP BY column_name, column_position, level
    )
),
dummies AS (
    SELECT * FROM levels WHERE has_few AND train_share > 0
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1
)"""

ONE_HOT_ENCODE = f"""{_WITH_DUMMIES}
SELECT split_name, row_id AS transaction_id,
    string_agg((t.level = d.level)::INT, '' ORDER BY d.column_position, d.level) AS dummy_bits,
    count(*) FILTER (t.level = d.level)::INT AS n_true
FROM texts AS t JOIN dummies AS d USING (column_name) GROUP BY split_name, row_id"""


def _frequency_sql(column: str) -> str:
    return f"""
    nullif(count({column}) OVER (PARTITION BY split_name, {column}), 0)
        / count(*) OVER (PARTITION BY split_name) AS {column}_freq"""


_FREQUENCY_COLUMNS = [
    "p_emaildomain",
    "r_emaildomain",
    "id_30",
    "id_31",
    "id_33",
    "device_info",
]

FREQUENCY_ENCODE = f"""{WITH_PAYMENTS}
SELECT split_name, transaction_id, {",".join(map(_frequency_sql, _FREQUENCY_COLUMNS))} FROM payments"""

SCHEMA_DIFFERENCE = f"""{_WITH_DUMMIES}
SELECT 'column' AS difference, column_name, '' AS level, min(split_name) AS only_in
FROM table_columns GROUP BY column_name HAVING count(*) = 1
UNION ALL
SELECT 'level', column_name, level, if(test_share = 0, 'train', 'test')
FROM levels WHERE has_few AND least(train_share, test_share) = 0"""

ASSEMBLE_FEATURES = f"""{_WITH_DUMMIES},
features AS (
    SELECT 1 AS part, column_position, column_name AS feature_name,
        avg(coalesce(number, -9999)) FILTER (split_name = 'train') AS train_mean,
        avg(coalesce(number, -9999)) FILTER (split_name = 'test') AS test_mean
    FROM cells WHERE data_type <> 'string' AND column_name NOT IN ('transaction_id', 'is_fraud')
    GROUP BY column_name, column_position
    UNION ALL
    SELECT 2, column_position, column_name || '_' || level, train_share, test_share FROM dummies
    UNION ALL
    SELECT 3, column_position, column_name || '_freq', sum(train_share * train_share),
        sum(test_share * test_share)
    FROM levels WHERE NOT has_few GROUP BY column_name, column_position
)
SELECT (row_number() OVER (ORDER BY part, column_position, feature_name) - 1)::INT
        AS feature_position,
    feature_name, train_mean, test_mean, part = 2 AND test_mean = 0 AS absent_in_test
FROM features"""
