SELECT date_trunc('hour', event_ts) AS window_start, category, count(*) AS txn_count,
       ${rounded_total} AS total_amount, ${rounded_mean} AS avg_amount, ${rounded_maximum} AS max_amount,
       CAST(sum(txn_count) OVER (ORDER BY window_start) AS BIGINT) AS total_processed
FROM ${timed_history}
WHERE category IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
