WITH payments AS (SELECT * FROM txn_history)
SELECT * FROM ${features_of_payments}
