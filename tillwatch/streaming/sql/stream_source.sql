SELECT * EXCLUDE (event_ts, good) FROM ${marked_events}
