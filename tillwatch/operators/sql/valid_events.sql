SELECT *,
       (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000 AS latency_ms,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end,
       max(arrival_ts) OVER () AS latest_arrival
FROM ${marked_events}
WHERE good
