"""The results of ``riskloom.queries.nulls`` in DuckDB SQL."""

from riskloom.queries.shared_sql import WITH_CELLS, round_half_even_sql

MISSING_REPORT = f"""{WITH_CELLS}
SELECT column_name, n_missing, {round_half_even_sql("100 * n_missing", "all_rows", 2)} AS missing_pct,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank,
    missing_rank <= 12 AS in_top_12, 10 * n_missing > 9 * all_rows AS over_90
FROM train_profile WHERE n_missing > 0"""

MISSING_BANDS = f"""{WITH_CELLS}
SELECT band_no, band, count(column_name) AS n_columns,
    100.0::DOUBLE * count(column_name) / nullif(sum(count(column_name)) OVER (), 0)
        AS pct_of_columns
FROM (
    VALUES (1, '0-25%', 0, 25), (2, '25-50%', 25, 50), (3, '50-75%', 50, 75),
        (4, '75-90%', 75, 90), (5, '90%+', 90, 100)
) AS bands(band_no, band, low, high)
LEFT JOIN train_profile ON 100 * n_missing > low * all_rows AND 100 * n_missing <= high * all_rows
GROUP BY band_no, band"""

MISSING_VS_TARGET = f"""{WITH_CELLS}
SELECT column_name, (level IS NULL)::INT AS na_flag, count(*) AS n_rows, avg(label) AS fraud_rate,
    10 * n_missing > 9 * all_rows AS over_90
FROM train_cells JOIN train_profile USING (column_name) WHERE n_missing > 0 GROUP BY ALL"""

LEAST_MISSING_IDENTITY_COLUMN = f"""{WITH_CELLS}
SELECT column_name, n_missing, missing_pct FROM train_profile
WHERE starts_with(column_name, 'id_') AND n_missing > 0 ORDER BY n_missing, column_name LIMIT 1"""

MISSING_FLAGS = f"""{WITH_CELLS}
SELECT transaction_id, (addr1 IS NULL)::INT AS addr1_na_flag,
    (r_emaildomain IS NULL)::INT AS r_emaildomain_na_flag, (v12 IS NULL)::INT AS v12_na_flag,
    (device_info IS NULL)::INT AS device_info_na_flag,
    (SELECT count(*) FROM train_profile WHERE n_missing > 0)::INT AS n_flags, n_flags_set
FROM train JOIN (
    SELECT row_id, (count(*) - count(level))::INT AS n_flags_set FROM train_cells GROUP BY row_id
) ON row_id = transaction_id"""

DROP_SPARSE_COLUMNS = f"""{WITH_CELLS}
SELECT column_name, missing_pct AS train_missing_pct, dropped,
    CASE WHEN NOT dropped
        THEN row_number() OVER (PARTITION BY dropped ORDER BY column_position)::INT
    END AS kept_position
FROM (SELECT *, 100 * n_missing > 85 * all_rows AS dropped FROM train_profile)"""

FILL_SENTINEL = f"""{WITH_CELLS}
SELECT split_name, column_name, 0::BIGINT AS n_null,
    count(*) FILTER (coalesce(level, '-9999') = '-9999') AS n_sentinel,
    avg(coalesce(number, -9999)) FILTER (data_type <> 'string') AS mean_value
FROM cells GROUP BY split_name, column_name"""
