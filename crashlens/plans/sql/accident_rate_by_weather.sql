WITH hours AS (
    SELECT DISTINCT airport_code, date_trunc('hour', obs_time) AS hour, trim(weather_condition) AS weather_condition
    FROM weather_obs WHERE weather_condition IS NOT NULL AND airport_code IS NOT NULL
)
SELECT h.weather_condition, count(DISTINCT (h.airport_code, h.hour)) AS station_hours, count(DISTINCT a.id) AS accidents_count,
       100.0 * count(DISTINCT a.id) / count(DISTINCT (h.airport_code, h.hour)) AS accidents_per_100_hours
FROM hours h LEFT JOIN accidents a ON a.airport_code = h.airport_code AND date_trunc('hour', a.start_time) = h.hour
GROUP BY 1
