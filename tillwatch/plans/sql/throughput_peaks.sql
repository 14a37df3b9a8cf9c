SELECT date_trunc('minute', tick) AS minute_start, CAST(sum(n) AS BIGINT) AS event_count,
       event_count / 60 AS throughput, count(*) AS active_seconds, max(n) AS peak_rate,
       first(tick ORDER BY n DESC, tick) AS peak_second, peak_rate / throughput AS burst_ratio
FROM (SELECT date_trunc('second', arrival_ts) AS tick, count(*) AS n FROM ${valid_events} GROUP BY 1)
GROUP BY 1
