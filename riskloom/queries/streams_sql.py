"""The final results of ``riskloom.queries.streams`` in DuckDB SQL."""

from riskloom.queries.shared_sql import DAY, HOUR


def _latest_records_sql(feed: str) -> str:
    return f"""(
    SELECT * FROM {feed}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) = 1
)"""


STREAM_PREPARE = f"""
SELECT transaction_id, t.delivery_id, i.delivery_id AS identity_delivery_id, transaction_dt,
    transaction_amt, card1, p_emaildomain, id_01, device_type, device_info, ({DAY})::INT AS day,
    ({HOUR})::INT AS hour
FROM {_latest_records_sql("transaction_feed")} AS t
LEFT JOIN {_latest_records_sql("identity_feed")} AS i USING (transaction_id)"""

STREAM_GROUP_STATISTICS = rf"""
SELECT key_column, coalesce(cell, '-9999') AS level, count(*) AS transaction_count,
    avg(transaction_amt) AS transaction_mean
FROM (
    SELECT transaction_amt, regexp_replace(COLUMNS('^card[1235]$')::VARCHAR, '\.0$', ''),
        card4, card6, p_emaildomain, r_emaildomain
    FROM {_latest_records_sql("transaction_feed")}
) UNPIVOT INCLUDE NULLS (cell FOR key_column IN (COLUMNS(* EXCLUDE (transaction_amt))))
GROUP BY ALL"""

_UNPIVOT_MONITORED_COLUMNS = """UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (product_cd, card4, card6, p_emaildomain, r_emaildomain)
)"""

STREAM_LEVEL_COUNTS = f"""
WITH arrived AS (
    SELECT floor(transaction_dt / 86400)::BIGINT AS elapsed_day, column_name,
        coalesce(cell, '-9999') AS level, count(DISTINCT delivery_id) AS n_deliveries
    FROM transaction_feed {_UNPIVOT_MONITORED_COLUMNS} GROUP BY ALL
),
known AS (
    SELECT column_name, coalesce(cell, '-9999') AS level, count(*) AS n_rows
    FROM train_transaction {_UNPIVOT_MONITORED_COLUMNS} GROUP BY ALL
)
SELECT arrived.*, coalesce(n_rows, 0) / (SELECT count(*) FROM train_transaction) AS train_share,
    n_rows IS NULL AS unseen
FROM arrived LEFT JOIN known USING (column_name, level)"""
