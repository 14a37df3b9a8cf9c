SELECT * FROM ${window_totals} WHERE window_end <= (SELECT max(arrival_ts) FROM ${valid_events})
