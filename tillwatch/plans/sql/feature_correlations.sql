WITH names AS (
    SELECT unnest([
        'amount', 'is_fraud', 'amount_log', 'user_total_spend', 'user_avg_spend', 'user_txn_count',
        'user_max_spend', 'spend_vs_avg', 'merchant_txn_count', 'merchant_avg_amount',
        'merchant_fraud_rate', 'is_weekend', 'is_night', 'time_risk_score', 'fraud_risk_score'
    ]) AS name
), numbers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, TRY_CAST(COLUMNS(*) AS DOUBLE) FROM ${fraud_features}
), cells AS MATERIALIZED (
    FROM numbers UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
), found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS row_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(row_count, 0) AS row_count, correlation
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN found ON (column_a, column_b) = (a.name, b.name)
