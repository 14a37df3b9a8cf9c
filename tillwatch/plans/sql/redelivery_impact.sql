SELECT category, received_count, received_amount, coalesce(kept_count, 0) AS original_count,
       coalesce(kept_amount, 0) AS original_amount,
       (received_count - original_count) / received_count AS duplicate_share
FROM (
    SELECT category, count(*) AS received_count, ${rounded_total} AS received_amount
    FROM ${valid_events} GROUP BY category
)
LEFT JOIN (
    SELECT category, count(*) AS kept_count, ${rounded_total} AS kept_amount
    FROM ${exactly_once_events} GROUP BY category
) USING (category)
