WITH lags AS (
    SELECT is_fraud, epoch_us(max(event_ts) OVER (ORDER BY arrival_ts, seq)) - epoch_us(event_ts) AS lag_us
    FROM ${valid_events}
)
SELECT wait_s, count(lag_us) AS late_events, count(*) FILTER (is_fraud = 1) AS late_frauds,
       late_events / nullif((SELECT count(*) FROM lags), 0) AS late_share
FROM unnest([0, 1, 2, 10, 60, 600, 3600]) AS waits (wait_s)
LEFT JOIN lags ON lag_us > CAST(wait_s AS BIGINT) * 1000000
GROUP BY wait_s
