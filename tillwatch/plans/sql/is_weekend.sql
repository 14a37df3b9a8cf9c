SELECT transaction_id, day_of_week, is_weekend FROM ${fraud_features}
