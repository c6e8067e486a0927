-- Per station: accidents and those with a usable temperature reading within 3 hours before the weather time.
WITH a AS (SELECT airport_code, coalesce(weather_timestamp, start_time) AS t FROM accidents WHERE airport_code IS NOT NULL),
covered AS (
  SELECT DISTINCT a.airport_code, a.t FROM (SELECT DISTINCT airport_code, t FROM a) a
  JOIN weather_obs o ON o.airport_code = a.airport_code AND o.obs_time <= a.t AND o.obs_time >= a.t - INTERVAL 3 HOUR
  WHERE o.temperature_f IS NOT NULL AND NOT isnan(o.temperature_f)
)
SELECT a.airport_code, count(*) AS accidents_count,
       CAST(count(c.t) AS BIGINT) AS covered_count, 100.0 * count(c.t) / count(*) AS covered_pct
FROM a LEFT JOIN covered c ON a.airport_code = c.airport_code AND a.t = c.t GROUP BY a.airport_code
