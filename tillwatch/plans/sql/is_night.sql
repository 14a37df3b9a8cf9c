SELECT transaction_id, hour_of_day, is_night FROM ${fraud_features}
