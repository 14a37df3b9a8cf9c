WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER so_far AS place,
           count(*) FILTER (good) OVER so_far AS processed,
           count(*) FILTER (NOT good) OVER so_far AS rejected,
           count(*) FILTER (NOT good) OVER (so_far ROWS 2 PRECEDING) = 3 AS is_fatal,
           (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000 AS latency_ms
    FROM ${marked_events}
    WINDOW so_far AS (PARTITION BY run_id ORDER BY arrival_ts, seq)
), taken AS MATERIALIZED (
    FROM numbered
    QUALIFY place <= coalesce(min(place) FILTER (is_fatal) OVER (PARTITION BY run_id), place)
), closers AS MATERIALIZED (
    SELECT run_id, arrival_ts, min(place) AS place FROM taken WHERE good GROUP BY ALL
), successors AS MATERIALIZED (
    SELECT a.run_id, a.arrival_ts AS opened, b.arrival_ts AS closed, b.place
    FROM (SELECT DISTINCT run_id, arrival_ts FROM taken) a
    ASOF JOIN closers b ON a.run_id = b.run_id AND a.arrival_ts + INTERVAL 10 SECOND <= b.arrival_ts
), windows AS (
    SELECT run_id, NULL::TIMESTAMP AS window_start, min(arrival_ts) AS window_end,
           0::BIGINT AS after_place, 0::BIGINT AS last_place
    FROM taken
    GROUP BY run_id
    UNION ALL
    SELECT s.run_id, opened, closed, last_place, place
    FROM windows w JOIN successors s ON (w.run_id, window_end) = (s.run_id, opened)
), categories AS (
    SELECT run_id, window_start, window_end, category, count(*) AS category_count,
           ${rounded_total} AS category_total, ${rounded_mean} AS category_avg,
           ${rounded_maximum} AS category_max, last_place
    FROM windows JOIN taken USING (run_id)
    WHERE good AND place > after_place AND place <= last_place
    GROUP BY run_id, window_start, window_end, category, last_place
), lines AS MATERIALIZED (FROM (
    FROM categories
    UNION ALL BY NAME
    SELECT run_id, max(place) AS last_place, max(seq) FILTER (is_fatal) AS stop_seq
    FROM taken
    GROUP BY run_id
)), health AS (
    SELECT run_id, last_place, max(processed) AS processed, max(rejected) AS rejected,
           (epoch_us(max(arrival_ts) FILTER (good)) - epoch_us(min(arrival_ts) FILTER (good))) / 1e6
               AS runtime_s,
           list_sort((list(latency_ms ORDER BY place DESC) FILTER (good))[:10000]) AS latencies
    FROM (SELECT DISTINCT run_id, last_place FROM lines) JOIN taken USING (run_id)
    WHERE place <= last_place
    GROUP BY run_id, last_place
)
SELECT lines.* EXCLUDE (last_place, stop_seq), processed, rejected,
       coalesce(processed / nullif(runtime_s, 0), 0) AS throughput, unnest(${percentiles}), stop_seq
FROM lines JOIN health USING (run_id, last_place)
