SELECT seq, arrival_ts, CAST(row_number() OVER (ORDER BY arrival_ts DESC, seq DESC) AS INT) AS recency,
       latency_ms, window_start
FROM ${valid_events}
QUALIFY recency <= 10000
