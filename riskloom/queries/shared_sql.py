"""Shared DuckDB SQL for the ``*_sql`` modules. Each input table is a view of the same name."""

_TEST_IDENTITY_ALIASES = ", ".join(
    f"id{number:02d} AS id_{number:02d}" for number in range(1, 39)
)

DAY = "((floor(transaction_dt / 86400)::BIGINT - 1) % 7 + 7) % 7 + 1"
HOUR = "(floor(transaction_dt / 3600)::BIGINT % 24 + 24) % 24 + 1"
HOUR_GROUP = f"['Night', 'Morning', 'Afternoon', 'Evening'][({HOUR} + 5) // 6]"


def round_half_even_sql(dividend: str, divisor: str, decimals: int) -> str:
    """Build SQL for the exact quotient of two counts, rounded half to even."""
    scaled = f"({dividend} * {10**decimals})"
    return f"""(CASE WHEN 2 * ({scaled} % {divisor}) = {divisor}
        THEN 2 * round({scaled} / {divisor} / 2) ELSE round({scaled} / {divisor}) END
        / {10**decimals})"""


def _unpivot_sql(split: str) -> str:
    label = "is_fraud" if split == "train" else "NULL::INT"
    return f"""
    SELECT '{split}' AS split_name, row_id, label, column_name, cell
    FROM (SELECT transaction_id AS row_id, {label} AS label, COLUMNS(*)::VARCHAR FROM {split})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, label))))"""


def _column_metadata_sql(split: str) -> str:
    return f"""
    SELECT '{split}' AS split_name, column_name, row_number() OVER ()::INT AS column_position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {_JOINED[split]})"""


_JOINED = {
    "train": "SELECT * FROM train_transaction LEFT JOIN train_identity USING (transaction_id)",
    "test": f"""SELECT * FROM test_transaction LEFT JOIN (
        SELECT transaction_id, {_TEST_IDENTITY_ALIASES}, device_type, device_info FROM test_identity
    ) USING (transaction_id)""",
}

# The ``train`` and ``test`` CTEs are the joined tables, and ``payments`` is their union.
WITH_PAYMENTS = f"""
WITH train AS ({_JOINED["train"]}),
test AS ({_JOINED["test"]}),
payments AS (
    SELECT 'train' AS split_name, * FROM train
    UNION ALL BY NAME SELECT 'test' AS split_name, * FROM test
)"""

# The ``cells`` CTE has one row per payment and column, and ``profile`` one per split and column.
# In both, ``column_position`` is the position in the train schema.
WITH_CELLS = rf"""{WITH_PAYMENTS},
table_columns AS ({_column_metadata_sql("train")} UNION ALL {_column_metadata_sql("test")}),
cells AS (
    SELECT split_name, row_id, label, column_name, column_position, data_type,
        CASE WHEN data_type = 'double' THEN regexp_replace((cell::DOUBLE + 0)::VARCHAR, '\.0$', '')
            ELSE cell END AS level,
        CASE WHEN data_type <> 'string' THEN cell::DOUBLE END AS number
    FROM ({_unpivot_sql("train")} UNION ALL {_unpivot_sql("test")})
    JOIN (SELECT * EXCLUDE (split_name) FROM table_columns WHERE split_name = 'train')
        USING (column_name)
),
profile AS (
    SELECT split_name, column_name, column_position, data_type, count(*) AS all_rows,
        count(*) - count(level) AS n_missing, 100.0::DOUBLE * n_missing / all_rows AS missing_pct,
        count(DISTINCT level) AS n_distinct,
        CASE WHEN data_type = 'string' THEN if(n_distinct > 20, 'high_cardinality', 'categorical')
            ELSE if(n_distinct < 10, 'numeric_categorical', 'numeric') END AS role
    FROM cells GROUP BY split_name, column_name, column_position, data_type
),
train_cells AS (SELECT * FROM cells WHERE split_name = 'train'),
train_profile AS (SELECT * FROM profile WHERE split_name = 'train')"""

# The ``fenced`` CTE has two rows per numeric value, with its split's outlier bounds for the 1% and
# 5% tails.
WITH_FENCES = f"""{WITH_CELLS},
tails AS (
    SELECT split_name, column_name, unnest([1, 5]) AS tail_pct,
        unnest([quantile_cont(number, 0.01), quantile_cont(number, 0.05)]) AS a,
        unnest([quantile_cont(number, 0.99), quantile_cont(number, 0.95)]) AS b
    FROM cells WHERE data_type <> 'string' GROUP BY split_name, column_name
),
fenced AS (
    SELECT cells.*, role, tail_pct, a - 1.5 * (b - a) AS low_fence, b + 1.5 * (b - a) AS high_fence,
        CASE WHEN number < low_fence - 1e-10 * abs(low_fence) THEN 'low'
            WHEN number > high_fence + 1e-10 * abs(high_fence) THEN 'high' END AS side,
        CASE side WHEN 'low' THEN low_fence WHEN 'high' THEN high_fence END AS fence
    FROM cells JOIN tails USING (split_name, column_name)
    JOIN profile USING (split_name, column_name)
)"""
