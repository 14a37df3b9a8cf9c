SELECT day_of_week, hour_of_day, ${time_risk} AS time_risk_score, count(is_fraud) AS txn_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count, avg(is_fraud) AS fraud_rate,
       fraud_rate * sum(txn_count) OVER () / nullif(sum(fraud_count) OVER (), 0) AS lift
FROM (SELECT n // 24 AS day_of_week, n % 24 AS hour_of_day FROM range(168) AS hours (n))
LEFT JOIN txn_history USING (day_of_week, hour_of_day)
GROUP BY day_of_week, hour_of_day
