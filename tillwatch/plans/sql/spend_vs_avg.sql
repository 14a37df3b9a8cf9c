SELECT transaction_id, user_id, amount, user_avg_spend, spend_vs_avg FROM ${fraud_features}
