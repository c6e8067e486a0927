-- One line per (state, county): accidents, severe ones, share of the state, mean duration, most common weather.
WITH d AS (SELECT state, county, severity, weather_condition, (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) AS h FROM clean_accidents),
w AS (SELECT state, county, weather_condition, count(*) AS n FROM d GROUP BY ALL),
top AS (SELECT state, county, arg_min(weather_condition, (-n, weather_condition)) AS top_weather FROM w GROUP BY ALL),
c AS (SELECT state, county, count(*) AS accidents_count, CAST(count_if(severity = 4) AS BIGINT) AS severe_count,
             CAST(sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // (2 * count(h))) / 100.0 AS DOUBLE) AS m FROM d GROUP BY ALL)
SELECT c.state, c.county, c.accidents_count, c.severe_count,
       100.0 * c.accidents_count / sum(c.accidents_count) OVER (PARTITION BY c.state) AS pct_of_state,
       m AS mean_duration_hr, top.top_weather
FROM c JOIN top ON c.state IS NOT DISTINCT FROM top.state AND c.county IS NOT DISTINCT FROM top.county
