WITH payments AS (
    SELECT * FROM txn_history
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
      AND is_fraud IS NOT NULL AND amount BETWEEN 1e-2 AND 5e4 AND hour_of_day BETWEEN 0 AND 23
      AND day_of_week BETWEEN 0 AND 6 AND ${instant} IS NOT NULL
)
SELECT * FROM ${features_of_payments}
