SELECT CAST(grouping(category, country, amount_bin) AS INT) AS rolled_up, category, country, amount_bin,
       count(*) AS txn_count, count(DISTINCT user_id) AS user_count, avg(is_fraud) AS fraud_rate,
       avg(fraud_risk_score) AS avg_risk_score
FROM ${fraud_features}
GROUP BY CUBE (category, country, amount_bin)
HAVING count(*) > 0
