SELECT total_processed, (SELECT count(*) FROM txn_events) - total_processed AS total_dropped, runtime_s,
       coalesce(total_processed / nullif(runtime_s, 0), 0) AS throughput, unnest(${percentiles}),
       coalesce(len(latencies), 0) AS latency_count, windows_flushed
FROM (
    SELECT count(*) AS total_processed,
           coalesce((epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1e6, 0) AS runtime_s,
           list_sort(list(latency_ms ORDER BY arrival_ts DESC, seq DESC)[:10000]) AS latencies,
           count(DISTINCT window_start) FILTER (window_end <= latest_arrival) AS windows_flushed
    FROM ${valid_events}
)
