SELECT transaction_id, user_id, amount, user_total_spend FROM ${fraud_features}
