SELECT CAST(${instant} AS DATE) AS txn_date, count(*) AS row_count,
       count(fraud_risk_score) AS scored_rows, avg(fraud_risk_score) AS avg_risk_score,
       max(fraud_risk_score) AS max_risk_score
FROM ${fraud_features}
GROUP BY 1
