SELECT opens AS window_start, opens + INTERVAL 10 SECOND AS window_end, count(*) AS total_txns,
       ${rounded_total} AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, event_ts) AS opens FROM ${valid_events})
WHERE arrival_ts < opens + INTERVAL 70 SECOND AND opens + INTERVAL 70 SECOND <= latest_arrival
GROUP BY opens
