WITH gaps AS (
    SELECT *, arrival_ts > lag(arrival_ts) OVER (PARTITION BY user_id ORDER BY arrival_ts)
                           + INTERVAL 30 SECOND AS after_silence
    FROM ${valid_events}
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(arrival_ts) AS session_start, max(arrival_ts) AS last_arrival, count(*) AS txn_count,
       ${rounded_total} AS total_amount, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY user_id ORDER BY arrival_ts) AS silences
    FROM gaps
)
GROUP BY user_id, silences
HAVING last_arrival + INTERVAL 30 SECOND < max(latest_arrival)
