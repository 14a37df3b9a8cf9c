SELECT *, event_ts IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL AS good
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts), ${instant} AS event_ts
    FROM txn_events
)
