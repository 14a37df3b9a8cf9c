WITH objects AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS j
    FROM txn_messages
), records AS (
    SELECT message_id, arrival_ts, j,
           j ->> 'transaction_id' AS transaction_id,
           if(json_type(j, 'user_id') LIKE '%INT', try_cast(j -> 'user_id' AS BIGINT), NULL) AS user_id,
           if(json_type(j, 'merchant_id') LIKE '%INT', try_cast(j -> 'merchant_id' AS BIGINT), NULL)
               AS merchant_id,
           j ->> 'merchant_name' AS merchant_name,
           j ->> 'category' AS category,
           if(json_type(j, 'amount') SIMILAR TO 'DOUBLE|U?BIGINT', try_cast(j -> 'amount' AS DOUBLE), NULL)
               AS amount,
           j ->> 'currency' AS currency,
           j ->> 'country' AS country,
           if(json_type(j, 'is_fraud') LIKE '%INT', try_cast(j -> 'is_fraud' AS BIGINT), NULL) AS is_fraud,
           if(json_type(j, 'hour_of_day') LIKE '%INT', try_cast(j -> 'hour_of_day' AS BIGINT), NULL)
               AS hour_of_day,
           if(json_type(j, 'day_of_week') LIKE '%INT', try_cast(j -> 'day_of_week' AS BIGINT), NULL)
               AS day_of_week,
           j ->> 'timestamp' AS "timestamp"
    FROM objects
)
SELECT * EXCLUDE (j),
       CASE WHEN j IS NULL THEN 'malformed' WHEN ${instant} IS NULL THEN 'bad_timestamp'
            WHEN category IS NULL THEN 'no_category' WHEN amount IS NULL THEN 'no_amount' END AS reject_reason
FROM records
