SELECT transaction_id, user_id, amount, user_max_spend FROM ${fraud_features}
