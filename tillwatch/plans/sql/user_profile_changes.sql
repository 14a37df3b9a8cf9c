WITH figures AS (
    SELECT side, user_id, count(transaction_id) AS n, ${rounded_total} AS total,
           ${rounded_maximum} AS largest
    FROM (
        SELECT 'old' AS side, * FROM txn_history
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM ${upsert_transactions}
    )
    GROUP BY side, user_id
)
SELECT b.user_id, CASE WHEN a.side IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       a.n AS old_txn_count, b.n AS new_txn_count, a.total AS old_total_spend,
       b.total AS new_total_spend, a.largest AS old_max_spend, b.largest AS new_max_spend
FROM figures b LEFT JOIN figures a ON a.side = 'old' AND a.user_id IS NOT DISTINCT FROM b.user_id
WHERE b.side = 'new' AND (a.n, a.total, a.largest) IS DISTINCT FROM (b.n, b.total, b.largest)
