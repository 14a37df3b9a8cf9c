WITH RECURSIVE frauds AS (
    SELECT user_id, merchant_id, date_trunc('hour', event_ts) AS clock_hour
    FROM ${timed_history}
    WHERE is_fraud = 1 AND user_id IS NOT NULL AND merchant_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS partner
    FROM frauds a JOIN frauds b USING (merchant_id, clock_hour)
    WHERE a.user_id <> b.user_id
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.user_id, links.partner FROM reach JOIN links ON reach.partner = links.user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size,
       CAST(sum(fraud_rows) OVER ring AS BIGINT) AS ring_fraud_rows
FROM (SELECT user_id, min(partner) AS ring_id FROM reach GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS fraud_rows FROM frauds GROUP BY user_id) USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
