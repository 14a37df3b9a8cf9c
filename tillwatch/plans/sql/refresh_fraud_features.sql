WITH payments AS (SELECT * EXCLUDE (delivery_no) FROM ${upsert_transactions})
SELECT * FROM ${features_of_payments}
