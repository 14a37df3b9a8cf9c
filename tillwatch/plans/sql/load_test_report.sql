SELECT run_id, traffic_pattern, base_rate, coalesce(sent, 0) AS sent, coalesce(lost, 0) AS lost,
       coalesce(processed, 0) AS processed, coalesce(rejected, 0) AS rejected,
       coalesce(processed / nullif(runtime_s, 0), 0) AS throughput, unnest(${percentiles})
FROM producer_runs
LEFT JOIN (
    SELECT run_id, count(*) AS sent, count(*) FILTER (is_lost) AS lost FROM ${traced_sends} GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS rejected FROM ${marked_events} WHERE NOT good GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS processed,
           (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1e6 AS runtime_s,
           list_sort(list(latency_ms ORDER BY arrival_ts DESC, seq DESC)[:10000]) AS latencies
    FROM ${valid_events}
    GROUP BY run_id
) USING (run_id)
