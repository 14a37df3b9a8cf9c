SELECT seq, arrival_ts, window_start, window_end FROM ${valid_events}
