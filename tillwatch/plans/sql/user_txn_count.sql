SELECT transaction_id, user_id, amount, user_txn_count FROM ${fraud_features}
