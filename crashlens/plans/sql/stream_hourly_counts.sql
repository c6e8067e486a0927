-- Accidents per state and whole hour of the start time.
SELECT state, date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, count(*) AS accidents_count
FROM accidents GROUP BY ALL
