SELECT w.window_start, w.window_end, total_txns, arrival_ts AS flushed_at,
       (epoch_us(arrival_ts) - epoch_us(w.window_end)) / 1e6 AS delay_s
FROM ${window_totals} w ASOF JOIN ${valid_events} e ON w.window_end <= e.arrival_ts
