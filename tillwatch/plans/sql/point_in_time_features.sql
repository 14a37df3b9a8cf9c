SELECT transaction_id, user_id, merchant_id, amount, event_ts,
       count(transaction_id) OVER payer AS user_txn_count,
       avg(amount) OVER payer AS user_avg_spend,
       max(amount) OVER payer AS user_max_spend,
       count(transaction_id) OVER payee AS merchant_txn_count,
       avg(is_fraud) OVER payee AS merchant_fraud_rate,
       3e-1 * amount / nullif(user_avg_spend + 1e-3, 0) + 4e-1 * merchant_fraud_rate
       + 3e-1 * ${time_risk} AS fraud_risk_score
FROM (SELECT *, epoch_us(event_ts) AS us FROM ${timed_history})
WINDOW payer AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       payee AS (PARTITION BY merchant_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
