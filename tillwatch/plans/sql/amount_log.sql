SELECT transaction_id, amount, amount_log FROM ${fraud_features}
