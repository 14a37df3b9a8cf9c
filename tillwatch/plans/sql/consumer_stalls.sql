SELECT g.run_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s,
       count(send_id) AS sends_in_gap,
       CASE WHEN sends_in_gap > 0 THEN 'consumer_stalled' ELSE 'producer_idle' END AS cause
FROM (
    SELECT run_id, lag(arrival_ts) OVER (PARTITION BY run_id ORDER BY arrival_ts) AS gap_start,
           arrival_ts AS gap_end
    FROM ${marked_events}
    QUALIFY gap_end > gap_start + INTERVAL 2 SECOND
) g
LEFT JOIN ${utc_sends} s
       ON s.run_id = g.run_id AND sent_at > gap_start AND sent_at < gap_end - INTERVAL 2 SECOND
GROUP BY g.run_id, gap_start, gap_end
