SELECT txn_date, CAST(rank() OVER (PARTITION BY txn_date ORDER BY risk_score DESC) AS INT) AS risk_rank,
       transaction_id, user_id, merchant_id, amount, risk_score,
       CASE greatest(spend, merchant, timing) WHEN spend THEN 'spend' WHEN merchant THEN 'merchant'
            ELSE 'time' END AS main_driver
FROM (
    SELECT *, CAST(${instant} AS DATE) AS txn_date, round(fraud_risk_score, 6) AS risk_score,
           round(3e-1 * spend_vs_avg, 6) AS spend, round(4e-1 * merchant_fraud_rate, 6) AS merchant,
           round(3e-1 * time_risk_score, 6) AS timing
    FROM ${fraud_features}
)
WHERE txn_date IS NOT NULL AND risk_score IS NOT NULL
QUALIFY risk_rank <= 20
