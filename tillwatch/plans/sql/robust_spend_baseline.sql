WITH RECURSIVE trimmed AS (
    SELECT user_id, count(*) AS txn_count, list(amount) AS kept, 0 AS passes
    FROM txn_history
    WHERE user_id IS NOT NULL AND amount > 0
    GROUP BY user_id
    UNION ALL
    SELECT user_id, txn_count, [x FOR x IN kept IF x <= highest], passes + 1
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS highest FROM trimmed)
    WHERE passes < 10 AND list_max(kept) > highest AND list_max(kept) > list_min(kept)
)
SELECT user_id, txn_count, len(kept) AS kept_count, list_avg(kept) AS robust_avg_spend,
       list_max(kept) AS max_kept_amount, passes AS rounds
FROM trimmed
QUALIFY passes = max(passes) OVER (PARTITION BY user_id)
