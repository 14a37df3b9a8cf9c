WITH samples AS (
    SELECT window_start, total_processed, list_sort(
        (SELECT list(latency_ms ORDER BY arrival_ts, seq) FROM ${valid_events})
        [greatest(1, total_processed - 9999):total_processed]
    ) AS latencies
    FROM ${running_processed}
)
SELECT w.*, unnest(${percentiles}), backlog AS queue_depth, total_processed
FROM ${closed_windows} w JOIN samples USING (window_start) JOIN ${backlog_depth} USING (window_start)
