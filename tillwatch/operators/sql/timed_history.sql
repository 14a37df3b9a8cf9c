SELECT *, CAST(event_ts AS DATE) AS txn_date
FROM (SELECT *, ${instant} AS event_ts FROM txn_history)
WHERE event_ts IS NOT NULL
