SELECT transaction_id, hour_of_day, day_of_week, time_risk_score FROM ${fraud_features}
