SELECT version_no, merchant_id, count(transaction_id) AS merchant_txn_count,
       avg(amount) AS merchant_avg_amount, avg(is_fraud) AS merchant_fraud_rate
FROM (
    SELECT *
    FROM (SELECT 0 AS version_no UNION SELECT delivery_no FROM txn_deliveries)
    JOIN ${all_changes} ON delivery_no <= version_no
    QUALIFY transaction_id IS NULL OR 1 = rank() OVER (
        PARTITION BY version_no, transaction_id, user_id ORDER BY delivery_no DESC, change_id DESC
    )
)
GROUP BY ALL
