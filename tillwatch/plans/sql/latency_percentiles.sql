SELECT category, unnest(${percentiles}), latency_count
FROM (
    SELECT category, list_sort(list(latency_ms)) AS latencies, count(*) AS latency_count
    FROM ${valid_events}
    GROUP BY ROLLUP (category)
)
