SELECT seq, e.user_id, e.merchant_id, amount, user_avg_spend, merchant_fraud_rate,
       amount / nullif(user_avg_spend + 1e-3, 0) AS spend_vs_avg, ${time_risk} AS time_risk_score,
       3e-1 * spend_vs_avg + 4e-1 * merchant_fraud_rate + 3e-1 * time_risk_score AS fraud_risk_score
FROM ${valid_events} e
LEFT JOIN ${user_profiles} u ON e.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN (
    SELECT merchant_id, avg(is_fraud) AS merchant_fraud_rate FROM txn_history GROUP BY merchant_id
) m ON e.merchant_id IS NOT DISTINCT FROM m.merchant_id
