SELECT coalesce(m.merchant_id, h.merchant_id) AS merchant_id, m.merchant_id IS NOT NULL AS listed,
       m.merchant_name, m.category, m.country, count(h.transaction_id) AS merchant_txn_count,
       avg(h.amount) AS merchant_avg_amount, avg(h.is_fraud) AS merchant_fraud_rate
FROM merchants m FULL JOIN txn_history h ON m.merchant_id = h.merchant_id
GROUP BY ALL
