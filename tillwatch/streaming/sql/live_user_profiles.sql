SELECT user_id, sum(amount) AS user_total_spend, avg(amount) AS user_avg_spend,
       count(transaction_id) AS user_txn_count, max(amount) AS user_max_spend
FROM (SELECT * FROM txn_history UNION ALL BY NAME SELECT * FROM ${valid_events})
GROUP BY user_id
