SELECT transaction_id, user_id, amount, user_avg_spend FROM ${fraud_features}
