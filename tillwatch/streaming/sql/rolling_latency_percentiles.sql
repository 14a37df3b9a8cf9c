WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY arrival_ts, seq) AS n FROM ${valid_events}
), closes AS (
    SELECT window_start, category, max(n) AS newest FROM numbered WHERE window_end <= latest_arrival GROUP BY ALL
)
SELECT window_start, category, unnest(${percentiles}), len(latencies) AS latency_count
FROM (
    SELECT c.window_start, c.category, list_sort(list(latency_ms)) AS latencies
    FROM closes c JOIN numbered e ON e.category = c.category AND n BETWEEN newest - 9999 AND newest
    GROUP BY 1, 2
)
