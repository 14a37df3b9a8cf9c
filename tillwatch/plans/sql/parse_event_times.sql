SELECT seq, "timestamp", event_ts,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text
FROM ${marked_events}
