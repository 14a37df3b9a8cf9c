SELECT transaction_id, spend_vs_avg, merchant_fraud_rate, time_risk_score, fraud_risk_score
FROM ${fraud_features}
