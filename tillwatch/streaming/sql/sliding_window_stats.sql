SELECT opens AS window_start, opens + INTERVAL 10 SECOND AS window_end, category, count(*) AS txn_count,
       ${rounded_total} AS total_amount, ${rounded_mean} AS avg_amount, ${rounded_maximum} AS max_amount
FROM (
    SELECT category, amount, latest_arrival,
           time_bucket(INTERVAL 5 SECOND, arrival_ts) - to_seconds(unnest([0, 5])) AS opens
    FROM ${valid_events}
)
WHERE window_end <= latest_arrival
GROUP BY opens, category
