WITH breaches AS (
    SELECT window_start, window_end, count(*) AS n,
           list_sort(list(latency_ms))[count(*) * 99 // 100 + 1] AS p99
    FROM ${valid_events}
    GROUP BY window_start, window_end
    HAVING p99 > 10000
), starts AS (
    SELECT *, window_start IS DISTINCT FROM lag(window_end) OVER (ORDER BY window_start) AS is_first
    FROM breaches
)
SELECT min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
       CAST(sum(n) AS BIGINT) AS event_count, max(p99) AS worst_p99
FROM (SELECT *, sum(CAST(is_first AS INT)) OVER (ORDER BY window_start) AS episode FROM starts)
GROUP BY episode
