"""The results of ``riskloom.queries.evaluation`` in DuckDB SQL."""

STRATIFIED_FOLDS = """
SELECT transaction_id, is_fraud, (ntile(3) OVER class - 1)::INT AS fold_of_3,
    (ntile(5) OVER class - 1)::INT AS fold_of_5
FROM train_transaction WINDOW class AS (PARTITION BY is_fraud ORDER BY transaction_id)"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula, using the average rank for ties.
ROC_AUC = r"""
WITH ranked AS (
    SELECT score_column, score, is_fraud,
        rank() OVER (PARTITION BY score_column ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY score_column, score) - 1) / 2 AS mean_rank
    FROM (SELECT is_fraud, transaction_amt, COLUMNS('^c\d+$') FROM train_transaction)
        UNPIVOT INCLUDE NULLS (score FOR score_column IN (COLUMNS(* EXCLUDE (is_fraud))))
)
SELECT score_column, count(score) FILTER (is_fraud = 1) AS n_fraud,
    count(score) FILTER (is_fraud = 0) AS n_honest,
    (sum(mean_rank) FILTER (is_fraud = 1 AND score IS NOT NULL) - n_fraud * (n_fraud + 1) / 2)
        / nullif(n_fraud * n_honest, 0) AS auc
FROM ranked GROUP BY score_column"""

HARD_LABEL_METRICS = """
WITH rules AS (
    SELECT is_fraud = 1 AS fraud, product_cd IN ('C', 'H', 'R') AS product,
        coalesce(addr1 IN (264, 325), false) AS address, transaction_amt >= 110 AS amount
    FROM train_transaction
)
SELECT rule_name, count(*) FILTER (fraud AND hit) AS tp, count(*) FILTER (hit AND NOT fraud) AS fp,
    count(*) FILTER (fraud AND NOT hit) AS fn, count(*) FILTER (NOT fraud AND NOT hit) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM rules UNPIVOT (hit FOR rule_name IN (product, address, amount)) GROUP BY rule_name"""

CLASSIFICATION_REPORT = """
WITH predictions AS (
    SELECT is_fraud, coalesce(c1 > 5, false)::INT AS predicted, unnest([0, 1]) AS class
    FROM train_transaction
),
classes AS (
    SELECT class, count(*) FILTER (is_fraud = class AND predicted = class) AS hits,
        count(*) FILTER (is_fraud = class) AS n,
        coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM predictions GROUP BY class
)
SELECT class::VARCHAR AS report_row, p AS precision_score, r AS recall_score, f AS f1_score,
    n AS support
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT
FROM classes"""
