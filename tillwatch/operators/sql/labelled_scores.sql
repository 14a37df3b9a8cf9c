SELECT round(fraud_risk_score, 6) AS score, is_fraud
FROM ${fraud_features}
WHERE fraud_risk_score IS NOT NULL AND is_fraud IS NOT NULL
