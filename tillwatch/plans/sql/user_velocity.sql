SELECT transaction_id, user_id, amount, event_ts,
       count(*) OVER last_hour AS txn_count_1h,
       count(*) OVER last_day AS txn_count_24h,
       round(CAST(sum(${billionths}) OVER last_day AS DECIMAL(38, 0)), -7) / 1e9 AS spend_24h,
       count(DISTINCT merchant_id) OVER last_day AS merchant_count_24h
FROM (SELECT *, epoch_us(event_ts) AS us FROM ${timed_history} WHERE user_id IS NOT NULL)
WINDOW last_hour AS (PARTITION BY user_id ORDER BY us RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY user_id ORDER BY us RANGE 86399999999 PRECEDING)
