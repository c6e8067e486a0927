-- Known weather values against the fixed fill value and the station's latest usable reading within 3 hours.
WITH a AS (SELECT *, coalesce(weather_timestamp, start_time) AS t FROM accidents),
k AS (SELECT DISTINCT airport_code, t FROM a WHERE airport_code IS NOT NULL),
best AS (
  SELECT k.airport_code, k.t,
    max({'t': o.obs_time, 'v': o.temperature_f}) FILTER (WHERE o.temperature_f IS NOT NULL AND NOT isnan(o.temperature_f)).v AS temperature_f,
    max({'t': o.obs_time, 'v': o.wind_chill_f}) FILTER (WHERE o.wind_chill_f IS NOT NULL AND NOT isnan(o.wind_chill_f)).v AS wind_chill_f,
    max({'t': o.obs_time, 'v': o.humidity_pct}) FILTER (WHERE o.humidity_pct IS NOT NULL AND NOT isnan(o.humidity_pct)).v AS humidity_pct,
    max({'t': o.obs_time, 'v': o.pressure_in}) FILTER (WHERE o.pressure_in IS NOT NULL AND NOT isnan(o.pressure_in)).v AS pressure_in,
    max({'t': o.obs_time, 'v': o.visibility_mi}) FILTER (WHERE o.visibility_mi IS NOT NULL AND NOT isnan(o.visibility_mi)).v AS visibility_mi,
    max({'t': o.obs_time, 'v': o.wind_direction}) FILTER (WHERE o.wind_direction IS NOT NULL).v AS wind_direction,
    max({'t': o.obs_time, 'v': o.wind_speed_mph}) FILTER (WHERE o.wind_speed_mph IS NOT NULL AND NOT isnan(o.wind_speed_mph)).v AS wind_speed_mph,
    max({'t': o.obs_time, 'v': o.precipitation_in}) FILTER (WHERE o.precipitation_in IS NOT NULL AND NOT isnan(o.precipitation_in)).v AS precipitation_in,
    max({'t': o.obs_time, 'v': o.weather_condition}) FILTER (WHERE o.weather_condition IS NOT NULL).v AS weather_condition
  FROM k JOIN weather_obs o ON o.airport_code = k.airport_code AND o.obs_time <= k.t AND o.obs_time >= k.t - INTERVAL 3 HOUR
  GROUP BY ALL
)
SELECT 'temperature_f' AS column_name, count(*) AS known_count, count(best.temperature_f) AS station_count,
  avg(abs(a.temperature_f - 62.35)) FILTER (best.temperature_f IS NOT NULL) AS fixed_error, avg(abs(a.temperature_f - best.temperature_f)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.temperature_f IS NOT NULL AND NOT isnan(a.temperature_f)
UNION ALL
SELECT 'wind_chill_f' AS column_name, count(*) AS known_count, count(best.wind_chill_f) AS station_count,
  avg(abs(a.wind_chill_f - 0)) FILTER (best.wind_chill_f IS NOT NULL) AS fixed_error, avg(abs(a.wind_chill_f - best.wind_chill_f)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.wind_chill_f IS NOT NULL AND NOT isnan(a.wind_chill_f)
UNION ALL
SELECT 'humidity_pct' AS column_name, count(*) AS known_count, count(best.humidity_pct) AS station_count,
  avg(abs(a.humidity_pct - 0)) FILTER (best.humidity_pct IS NOT NULL) AS fixed_error, avg(abs(a.humidity_pct - best.humidity_pct)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.humidity_pct IS NOT NULL AND NOT isnan(a.humidity_pct)
UNION ALL
SELECT 'pressure_in' AS column_name, count(*) AS known_count, count(best.pressure_in) AS station_count,
  avg(abs(a.pressure_in - 29.83)) FILTER (best.pressure_in IS NOT NULL) AS fixed_error, avg(abs(a.pressure_in - best.pressure_in)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.pressure_in IS NOT NULL AND NOT isnan(a.pressure_in)
UNION ALL
SELECT 'visibility_mi' AS column_name, count(*) AS known_count, count(best.visibility_mi) AS station_count,
  avg(abs(a.visibility_mi - 0)) FILTER (best.visibility_mi IS NOT NULL) AS fixed_error, avg(abs(a.visibility_mi - best.visibility_mi)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.visibility_mi IS NOT NULL AND NOT isnan(a.visibility_mi)
UNION ALL
SELECT 'wind_direction' AS column_name, count(*) AS known_count, count(best.wind_direction) AS station_count,
  avg(CAST(a.wind_direction <> 'Calm' AS INT)) FILTER (best.wind_direction IS NOT NULL) AS fixed_error, avg(CAST(a.wind_direction <> best.wind_direction AS INT)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.wind_direction IS NOT NULL
UNION ALL
SELECT 'wind_speed_mph' AS column_name, count(*) AS known_count, count(best.wind_speed_mph) AS station_count,
  avg(abs(a.wind_speed_mph - 0)) FILTER (best.wind_speed_mph IS NOT NULL) AS fixed_error, avg(abs(a.wind_speed_mph - best.wind_speed_mph)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.wind_speed_mph IS NOT NULL AND NOT isnan(a.wind_speed_mph)
UNION ALL
SELECT 'precipitation_in' AS column_name, count(*) AS known_count, count(best.precipitation_in) AS station_count,
  avg(abs(a.precipitation_in - 0)) FILTER (best.precipitation_in IS NOT NULL) AS fixed_error, avg(abs(a.precipitation_in - best.precipitation_in)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.precipitation_in IS NOT NULL AND NOT isnan(a.precipitation_in)
UNION ALL
SELECT 'weather_condition' AS column_name, count(*) AS known_count, count(best.weather_condition) AS station_count,
  avg(CAST(a.weather_condition <> 'Cloudy' AS INT)) FILTER (best.weather_condition IS NOT NULL) AS fixed_error, avg(CAST(a.weather_condition <> best.weather_condition AS INT)) AS station_error
FROM a LEFT JOIN best ON a.airport_code = best.airport_code AND a.t = best.t WHERE a.weather_condition IS NOT NULL
