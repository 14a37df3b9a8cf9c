WITH plan AS (
    SELECT run_id, tick, base_rate * CASE traffic_pattern
        WHEN 'steady' THEN 1e0
        WHEN 'burst' THEN if(tick % 10 < 5, 3, 1)
        WHEN 'ramp' THEN 1 + 4 * (tick + 5e-1) / duration_s
    END AS target
    FROM (SELECT *, unnest(range(duration_s)) AS tick FROM producer_runs)
), actual AS (
    SELECT run_id, traffic_pattern,
           CAST(floor((epoch_us(sent_at) - epoch_us(started_at)) / 1e6) AS BIGINT) AS elapsed_s,
           count(*) AS sent
    FROM producer_sends JOIN producer_runs USING (run_id)
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, traffic_pattern, elapsed_s, sent,
       sum(target * CAST(tick = elapsed_s AS INT)) AS planned,
       sum(target * CAST(tick <= elapsed_s AS INT))
       - sum(sent) OVER (PARTITION BY run_id ORDER BY elapsed_s) AS behind_by
FROM actual LEFT JOIN plan USING (run_id)
GROUP BY run_id, traffic_pattern, elapsed_s, sent
