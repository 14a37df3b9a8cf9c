SELECT transaction_id, merchant_id, merchant_txn_count FROM ${fraud_features}
