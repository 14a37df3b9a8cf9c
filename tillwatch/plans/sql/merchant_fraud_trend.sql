SELECT *,
       sum(fraud_count) OVER recent / sum(txn_count) OVER recent AS fraud_rate_7d,
       sum(fraud_count) OVER earlier / sum(txn_count) OVER earlier AS earlier_fraud_rate,
       fraud_rate_7d / nullif(earlier_fraud_rate, 0) AS rate_ratio
FROM (
    SELECT merchant_id, txn_date, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_count
    FROM ${timed_history}
    WHERE merchant_id IS NOT NULL AND is_fraud IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY merchant_id ORDER BY txn_date RANGE INTERVAL 6 DAY PRECEDING),
       earlier AS (
           PARTITION BY merchant_id ORDER BY txn_date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAY PRECEDING
       )
