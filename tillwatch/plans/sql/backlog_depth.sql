WITH trips AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS made, window_start AS arrived FROM ${valid_events}
), counted AS (
    SELECT window_start,
           (SELECT count(*) FROM trips WHERE made = window_start) AS created,
           (SELECT count(*) FROM trips WHERE arrived = window_start) AS received,
           (SELECT count(*) FROM trips WHERE made <= window_start AND arrived > window_start) AS backlog
    FROM (SELECT made AS window_start FROM trips UNION SELECT arrived FROM trips)
)
SELECT *, CASE WHEN backlog >= 10000 THEN 'full' WHEN backlog >= 1000 THEN 'warning' ELSE 'ok' END
          AS backlog_level
FROM counted
