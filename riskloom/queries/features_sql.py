"""The results of ``riskloom.queries.features`` in DuckDB SQL."""

from riskloom.queries.shared_sql import DAY, HOUR, HOUR_GROUP, WITH_PAYMENTS

_KEYS = [
    *(f"card{n}" for n in range(1, 7)),
    "p_emaildomain",
    "r_emaildomain",
    "device_type",
]

_WITH_FILLED = f"""{WITH_PAYMENTS},
filled AS (
    SELECT split_name, transaction_id, transaction_amt,
        {", ".join(f"coalesce({key}, '-9999') AS {key}" for key in [*_KEYS, "device_info"])}
    FROM payments
),
coded AS (
    SELECT *, dense_rank() OVER (PARTITION BY split_name ORDER BY first_id) - 1 AS card4_code
    FROM (
        SELECT *, min(transaction_id) OVER (PARTITION BY split_name, card4) AS first_id FROM filled
    )
)"""

TIME_FEATURES = f"""{WITH_PAYMENTS}
SELECT split_name, transaction_id, ({DAY})::INT AS day, ({HOUR})::INT AS hour,
    (day >= 6)::INT AS new_is_weekend, {HOUR_GROUP} AS new_hour_group
FROM payments"""

PRODUCT_ADDRESS_FEATURES = f"""{WITH_PAYMENTS}
SELECT split_name, transaction_id,
    (product_cd IN ('C', 'H', 'R'))::INT AS new_is_fraud_high_product_cd,
    if(addr1 IN (264, 325), 'High Risk', 'Low Risk') AS new_addr1_group,
    coalesce(nullif(addr1, -9999) || '_' || nullif(addr2, -9999), 'Unknown') AS new_addr_combined
FROM payments"""


def _email_features_sql(column: str) -> str:
    return f"""
    CASE WHEN {column} <> '-9999' THEN split_part({column}, '.', 1) ELSE 'Unknown' END
        AS {column}_provider,
    if({column} IN ('postwren.example', 'mailfern.example', 'inkpost.example'),
        'commercial', 'other') AS {column}_type"""


EMAIL_FEATURES = f"""{WITH_PAYMENTS}
SELECT split_name, transaction_id, {_email_features_sql("p_emaildomain")}, {_email_features_sql("r_emaildomain")}
FROM payments"""

DEVICE_FEATURES = rf"""{_WITH_FILLED}
SELECT split_name, transaction_id,
    coalesce(nullif(regexp_extract(nullif(device_info, '-9999'), '[^\pZ\t-\r\x85]+'), ''),
        'Unknown') AS new_device_info_group,
    (device_type = 'desktop')::INT AS new_device_type_flag,
    count(DISTINCT transaction_id) OVER (PARTITION BY split_name, device_type, device_info)
        AS new_device_transaction_count
FROM filled"""

AMOUNT_RATIOS = f"""{_WITH_FILLED}
SELECT split_name, transaction_id,
    transaction_amt / (card1 + 1e-5) AS new_transaction_amt_card1_ratio,
    if(card1 = -9999, -9999, transaction_amt / nullif(card1, 0))
        AS new_transaction_amt_to_card1_ratio,
    transaction_amt / (card4_code + 1e-5) AS new_transaction_amt_card4_ratio
FROM coded"""


def _split_group_stats_sql(key: str) -> str:
    return f"""
    count(*) OVER (PARTITION BY split_name, {key}) AS new_{key}_transaction_count,
    avg(transaction_amt) OVER (PARTITION BY split_name, {key}) AS new_{key}_transaction_mean"""


GROUP_AMOUNT_FEATURES = f"""{_WITH_FILLED}
SELECT split_name, transaction_id, {",".join(map(_split_group_stats_sql, _KEYS))} FROM filled"""

CARD_EMAIL_COUNT = f"""{_WITH_FILLED}
SELECT split_name, transaction_id, card1, p_emaildomain,
    count(*) OVER (PARTITION BY split_name, card1, p_emaildomain) AS new_card_email_freq
FROM filled"""

PREVIOUS_ROW_GAP = f"""{WITH_PAYMENTS}
SELECT split_name, transaction_id, transaction_dt, coalesce(
    transaction_dt - lag(transaction_dt) OVER (PARTITION BY split_name ORDER BY transaction_id), 0
) AS new_transaction_dt_diff
FROM payments"""

FIRST_SEEN_CODES = f"""{WITH_PAYMENTS},
firsts AS (
    SELECT split_name, transaction_id,
        min(transaction_id) FILTER (card4 IS NOT NULL) OVER (PARTITION BY split_name, card4) AS of4,
        min(transaction_id) FILTER (card1 IS NOT NULL) OVER (PARTITION BY split_name, card1) AS of1
    FROM payments
)
SELECT split_name, transaction_id,
    if(of4 IS NULL, 0, dense_rank() OVER (PARTITION BY split_name ORDER BY of4)) - 1 AS card4_code,
    if(of1 IS NULL, 0, dense_rank() OVER (PARTITION BY split_name ORDER BY of1)) - 1 AS card1_code
FROM firsts"""


def _train_group_stats_sql(key: str) -> str:
    return f"""
    count(train_amt) OVER (PARTITION BY {key}) AS new_{key}_transaction_count,
    coalesce(avg(train_amt) OVER (PARTITION BY {key}), avg(train_amt) OVER ())
        AS new_{key}_transaction_mean"""


APPLY_TRAIN_STATISTICS = f"""{_WITH_FILLED}
SELECT transaction_id, {",".join(map(_train_group_stats_sql, _KEYS))},
    count(train_amt) OVER (PARTITION BY card1, p_emaildomain) AS new_card_email_freq,
    count(train_amt) OVER (PARTITION BY device_info) / count(train_amt) OVER () AS device_info_freq,
    max(if(split_name = 'train', card4_code, -1)) OVER (PARTITION BY card4) AS card4_code
FROM (SELECT *, if(split_name = 'train', transaction_amt, NULL) AS train_amt FROM coded)
QUALIFY split_name = 'test'"""
