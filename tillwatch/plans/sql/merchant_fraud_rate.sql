SELECT transaction_id, merchant_id, merchant_fraud_rate FROM ${fraud_features}
