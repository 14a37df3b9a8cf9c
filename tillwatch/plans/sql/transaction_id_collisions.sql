SELECT transaction_id, count(*) AS row_count, count(DISTINCT h) AS distinct_records,
       count(DISTINCT user_id) AS distinct_users,
       CASE WHEN distinct_records = 1 THEN 'repeat' ELSE 'collision' END AS kind
FROM txn_history h
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
