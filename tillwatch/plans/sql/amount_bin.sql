SELECT transaction_id, amount, amount_bin FROM ${fraud_features}
