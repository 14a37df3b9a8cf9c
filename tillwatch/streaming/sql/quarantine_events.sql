SELECT * EXCLUDE (event_ts, good),
       CASE WHEN event_ts IS NULL THEN 'bad_timestamp' WHEN category IS NULL THEN 'no_category'
            ELSE 'no_amount' END AS reject_reason
FROM ${marked_events}
WHERE NOT good
