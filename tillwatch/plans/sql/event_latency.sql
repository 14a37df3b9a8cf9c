SELECT seq, event_ts, arrival_ts, latency_ms FROM ${valid_events}
