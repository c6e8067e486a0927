-- One line per state: accidents, severe ones, share, mean duration, most common weather.
WITH d AS (SELECT state, severity, weather_condition, (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) AS h FROM clean_accidents),
w AS (SELECT state, weather_condition, count(*) AS n FROM d GROUP BY ALL),
top AS (SELECT state, arg_min(weather_condition, (-n, weather_condition)) AS top_weather FROM w GROUP BY ALL),
s AS (SELECT state, count(*) AS accidents_count, count_if(severity = 4) AS severe_count, CAST(sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // (2 * count(h))) / 100.0 AS DOUBLE) AS m FROM d GROUP BY ALL),
t AS (SELECT sum(accidents_count) AS total FROM s)
SELECT s.state, s.accidents_count, CAST(s.severe_count AS BIGINT) AS severe_count,
       CAST(((2000 * accidents_count + total) // (2 * total) + 5) // 10 AS DOUBLE) AS percentage,
       m AS mean_duration_hr, top.top_weather
FROM s JOIN top ON s.state IS NOT DISTINCT FROM top.state, t
