WITH arrivals AS ${valid_events},
depths AS (
    SELECT a.run_id, count(b.seq) AS depth
    FROM arrivals a
    LEFT JOIN arrivals b ON a.run_id = b.run_id AND b.event_ts <= a.arrival_ts AND b.arrival_ts > a.arrival_ts
    GROUP BY a.run_id, a.seq
)
SELECT run_id, count(*) AS event_count, avg(depth) AS avg_depth, max(depth) AS max_depth,
       count(*) FILTER (depth >= 1000) AS warning_count,
       CASE WHEN queue_size > 0 THEN max_depth / queue_size END AS peak_fill
FROM depths LEFT JOIN producer_runs USING (run_id)
GROUP BY run_id, queue_size
