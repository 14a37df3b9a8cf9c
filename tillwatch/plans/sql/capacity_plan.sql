WITH loads AS (
    SELECT run_id, epoch_us(sent_at) AS us FROM producer_sends
    UNION ALL
    SELECT NULL, epoch_us(sent_at) FROM producer_sends
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY us) AS n FROM loads
), spans AS (
    SELECT *, (max(consumer_rate::HUGEINT * us - (n - 1) * 1000000) OVER earlier
               - (consumer_rate::HUGEINT * us - n * 1000000) + 999999) // 1000000 AS excess
    FROM numbered, (VALUES (100, 1000), (1000, 5000), (10000, 10000)) s(consumer_rate, queue_size)
    WINDOW earlier AS (PARTITION BY run_id, consumer_rate ORDER BY n)
), needs AS (
    SELECT run_id, consumer_rate::BIGINT AS consumer_rate, queue_size::BIGINT AS queue_size,
           count(*) AS sent, max(excess)::BIGINT AS needed_queue,
           make_timestamp(first(us ORDER BY excess DESC, us)) AS peak_at,
           max(excess) <= queue_size AS fits
    FROM spans
    GROUP BY run_id, consumer_rate, queue_size
)
SELECT *, consumer_rate IS NOT DISTINCT FROM
          min(consumer_rate) FILTER (fits) OVER (PARTITION BY run_id) AS recommended
FROM needs
