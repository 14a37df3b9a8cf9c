SELECT CAST(0 AS BIGINT) AS change_id, CAST(0 AS BIGINT) AS delivery_no, * FROM txn_history
UNION ALL BY NAME
SELECT * FROM txn_deliveries
