-- The 14 features over a relation named "payments".
SELECT *,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       ${size_class} AS amount_bin,
       sum(amount) OVER payer AS user_total_spend,
       avg(amount) OVER payer AS user_avg_spend,
       count(transaction_id) OVER payer AS user_txn_count,
       max(amount) OVER payer AS user_max_spend,
       amount / nullif(user_avg_spend + 1e-3, 0) AS spend_vs_avg,
       count(transaction_id) OVER payee AS merchant_txn_count,
       avg(amount) OVER payee AS merchant_avg_amount,
       avg(is_fraud) OVER payee AS merchant_fraud_rate,
       CAST(day_of_week >= 5 AS INT) AS is_weekend,
       CAST(hour_of_day >= 22 OR hour_of_day <= 6 AS INT) AS is_night,
       ${time_risk} AS time_risk_score,
       3e-1 * spend_vs_avg + 4e-1 * merchant_fraud_rate + 3e-1 * time_risk_score AS fraud_risk_score
FROM payments
WINDOW payer AS (PARTITION BY user_id), payee AS (PARTITION BY merchant_id)
