SELECT window_start, window_end, category, count(*) AS txn_count, ${rounded_total} AS total_amount,
       ${rounded_mean} AS avg_amount, ${rounded_maximum} AS max_amount
FROM ${valid_events}
GROUP BY 1, 2, 3
