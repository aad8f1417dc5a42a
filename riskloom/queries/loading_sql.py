"""The results of ``riskloom.queries.loading`` in DuckDB SQL."""

from riskloom.queries.shared_sql import DAY, HOUR, WITH_CELLS

_WITH_NULL_FIELDS = f"""{WITH_CELLS},
counted AS (
    SELECT * FROM payments JOIN (
        SELECT split_name, row_id AS transaction_id, (count(*) - count(level))::INT AS null_fields
        FROM cells GROUP BY split_name, row_id
    ) USING (split_name, transaction_id)
)"""

PREPARE_TRANSACTIONS = f"""{_WITH_NULL_FIELDS}
SELECT split_name, transaction_id, is_fraud, transaction_dt, transaction_amt, product_cd, card1,
    id_01, id_31, device_type, device_info, ({DAY})::INT AS day, ({HOUR})::INT AS hour, null_fields
FROM counted"""

STAGE_ROUNDTRIP = f"""{_WITH_NULL_FIELDS}
SELECT split_name, transaction_id, transaction_amt, card1, d9, p_emaildomain, device_info,
    null_fields
FROM counted"""

MERGE_FEED = """
WITH merged AS (
    SELECT * FROM (
        SELECT * FROM test_transaction
        UNION ALL BY NAME SELECT * EXCLUDE (received_dt) FROM transaction_feed
    ) QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY delivery_id DESC NULLS LAST
    ) = 1
),
nulls AS (
    SELECT row_id, count(*) FILTER (is_null)::INT AS null_fields
    FROM (SELECT transaction_id AS row_id, COLUMNS(* EXCLUDE (delivery_id)) IS NULL FROM merged)
        UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY row_id
)
SELECT transaction_id,
    CASE WHEN delivery_id IS NULL THEN 'kept'
        WHEN transaction_id IN (SELECT transaction_id FROM test_transaction) THEN 'updated'
        ELSE 'inserted' END AS merge_action,
    delivery_id, transaction_dt, transaction_amt, card1, p_emaildomain, null_fields
FROM merged JOIN nulls ON row_id = transaction_id"""
