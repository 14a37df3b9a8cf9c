SELECT * EXCLUDE (event_ts, good)
FROM ${marked_events}
WHERE good
QUALIFY transaction_id IS NULL
     OR row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_ts, seq) = 1
