SELECT time_bucket(INTERVAL 10 SECOND, sent_at) AS window_start, count(*) AS sent,
       count(*) FILTER (transaction_id IS NULL) AS untraceable, count(*) FILTER (is_lost) AS lost,
       lost / nullif(sent - untraceable, 0) AS drop_rate
FROM ${traced_sends}
GROUP BY 1
