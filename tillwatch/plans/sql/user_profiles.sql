SELECT user_id, sum(amount) AS user_total_spend, avg(amount) AS user_avg_spend,
       count(transaction_id) AS user_txn_count, max(amount) AS user_max_spend
FROM txn_history
GROUP BY user_id
