SELECT transaction_id, merchant_id, merchant_avg_amount FROM ${fraud_features}
