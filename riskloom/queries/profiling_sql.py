"""The results of ``riskloom.queries.profiling`` in DuckDB SQL."""

from collections.abc import Sequence

from riskloom.queries.shared_sql import (
    WITH_CELLS,
    WITH_FENCES,
    WITH_PAYMENTS,
    round_half_even_sql,
)


def _summary_sql(expr: str, percents: Sequence[int]) -> str:
    percentiles = ", ".join(
        f"quantile_cont({expr}, {p / 100}) AS p{p:02d}" for p in percents
    )
    return f"""count({expr}) AS n_values, avg({expr}) AS mean_value,
        list_stddev_samp([v - min({expr}) FOR v IN list({expr})]) AS std_value,
        min({expr}) AS min_value, {percentiles}, max({expr}) AS max_value"""


def histogram_sql(table: str, group_by: str, column: str, n_bins: int) -> str:
    """Build SQL for an equal-width histogram per group, binning values by edge comparison."""
    return f"""
    WITH spans AS (
        SELECT {group_by}, if(min({column}) = max({column}), 0.5, 0) AS margin,
            min({column}) - margin::DOUBLE AS low, (max({column}) + margin - low) / {n_bins} AS width
        FROM {table} GROUP BY {group_by}
    ),
    bins AS (
        SELECT *, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
        FROM (SELECT *, unnest(range(1, {n_bins} + 1))::INT AS bin_no FROM spans)
    )
    SELECT {group_by}, bin_no, bin_low, bin_high, count(*) FILTER (
        {column} >= bin_low - 1e-10 * width
        AND ({column} < bin_high - 1e-10 * width OR bin_no = {n_bins})
    ) AS n_rows
    FROM bins JOIN {table} USING ({group_by}) GROUP BY {group_by}, bin_no, bin_low, bin_high"""


PROFILE_TRANSACTIONS = f"""{WITH_FENCES},
rates AS (
    SELECT column_name, avg(label) FILTER (level IS NULL) AS fraud_rate_missing,
        avg(label) FILTER (level IS NOT NULL) AS fraud_rate_present
    FROM train_cells GROUP BY column_name
),
numbers AS (
    SELECT column_name, avg(number) AS mean_value, median(number) AS median_value,
        100.0::DOUBLE * count(side) / count(*) AS outlier_pct
    FROM fenced WHERE split_name = 'train' AND tail_pct = 1 AND role = 'numeric'
    GROUP BY column_name
)
SELECT column_name, role, n_distinct, n_missing, missing_pct, fraud_rate_missing,
    fraud_rate_present, mean_value, median_value, outlier_pct
FROM train_profile JOIN rates USING (column_name) LEFT JOIN numbers USING (column_name)"""

TABLE_OVERVIEW = f"""{WITH_CELLS}
SELECT table_columns.*, all_rows AS n_rows,
    count(*) OVER (PARTITION BY split_name)::INT AS n_columns, n_missing,
    n_missing > 0 AS has_missing, missing_pct
FROM table_columns JOIN profile USING (split_name, column_name)"""

HEAD_TAIL_ROWS = f"""{WITH_PAYMENTS}
SELECT table_end, row_number() OVER (PARTITION BY table_end ORDER BY transaction_id)::INT AS row_no,
    transaction_id, is_fraud, transaction_dt, transaction_amt, product_cd, card1, device_type,
    device_info
FROM (
    (SELECT 'head' AS table_end, * FROM train ORDER BY transaction_id LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM train ORDER BY transaction_id DESC LIMIT 5)
)"""

DESCRIBE_NUMERIC = f"""{WITH_CELLS}
SELECT column_name, {_summary_sql("number", [5, 25, 50, 75, 95, 99])}
FROM train_cells WHERE data_type <> 'string' GROUP BY column_name"""

DESCRIBE_IDENTITY = f"""
SELECT column_name, {_summary_sql("cell::DOUBLE", [25, 50, 75])}
FROM (SELECT COLUMNS(*)::VARCHAR FROM train_identity)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE train_identity) USING (column_name)
WHERE column_type <> 'VARCHAR' GROUP BY column_name"""

AMOUNT_PERCENTILES = f"""{WITH_PAYMENTS}
SELECT split_name, {_summary_sql("transaction_amt", [5, *range(10, 100, 10), 95, 99])}
FROM payments GROUP BY split_name"""

COLUMN_ROLES = (
    f"{WITH_CELLS} SELECT split_name, column_name, n_distinct, role FROM profile"
)

_WITH_CATEGORIES = f"""{WITH_CELLS},
categories AS (
    SELECT column_name, level, all_rows, all_rows - n_missing AS n_values, count(*) AS n_rows
    FROM train_cells JOIN train_profile USING (column_name)
    WHERE role LIKE '%categorical' AND level IS NOT NULL GROUP BY ALL
)"""

CATEGORY_SUMMARY = f"""{_WITH_CATEGORIES}
SELECT column_name, level, n_rows, 100.0::DOUBLE * n_rows / all_rows AS pct_of_rows
FROM categories"""

RARE_LEVEL_REPORT = f"""{_WITH_CATEGORIES}
SELECT *, {round_half_even_sql("n_rare", "n_levels", 1)} AS rare_ratio, rare_ratio > 0.5 AS mostly_rare
FROM (
    SELECT column_name, cut_bp, count(*) AS n_levels,
        count(*) FILTER (10000 * n_rows < cut_bp * n_values) AS n_rare
    FROM (SELECT *, unnest([1, 50]) AS cut_bp FROM categories) GROUP BY column_name, cut_bp
)"""

RARE_RATIO_HISTOGRAM = f"""
WITH report AS ({RARE_LEVEL_REPORT})
SELECT * RENAME (n_rows AS n_columns)
FROM ({histogram_sql("report", "cut_bp", "rare_ratio", 10)})"""

DISTINCT_VALUES = "SELECT DISTINCT addr2 FROM train_transaction"

HISTOGRAMS = WITH_PAYMENTS + " UNION ALL ".join(
    f"""
    SELECT split_name, '{column}' AS column_name, * EXCLUDE (split_name)
    FROM ({histogram_sql("payments", "split_name", column, n_bins)})"""
    for column, n_bins in (("transaction_dt", 60), ("transaction_amt", 50))
)

COMPARE_SPLITS = f"""{WITH_CELLS}
SELECT *, 100.0::DOUBLE * n_train / (SELECT count(*) FROM train_transaction) AS pct_train,
    100.0::DOUBLE * n_test / (SELECT count(*) FROM test_transaction) AS pct_test
FROM (
    SELECT column_name, level, count(*) FILTER (split_name = 'train') AS n_train,
        count(*) FILTER (split_name = 'test') AS n_test
    FROM cells
    WHERE level IS NOT NULL AND column_name IN ('product_cd', 'card4', 'card6', 'addr1', 'addr2',
        'p_emaildomain', 'r_emaildomain', 'device_type', 'device_info', 'v12', 'v36', 'v53')
    GROUP BY column_name, level
)"""
