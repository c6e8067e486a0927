-- Missing weather fields of live reports, filled from readings received up to 2 hours after the report.
WITH a AS (SELECT *, coalesce(weather_timestamp, start_time) AS t FROM live_reports),
best AS (
  SELECT a.report_no,
    max({'t': o.obs_time, 'v': o.temperature_f}) FILTER (WHERE o.temperature_f IS NOT NULL AND NOT isnan(o.temperature_f)).v AS temperature_f,
    max({'t': o.obs_time, 'v': o.wind_chill_f}) FILTER (WHERE o.wind_chill_f IS NOT NULL AND NOT isnan(o.wind_chill_f)).v AS wind_chill_f,
    max({'t': o.obs_time, 'v': o.humidity_pct}) FILTER (WHERE o.humidity_pct IS NOT NULL AND NOT isnan(o.humidity_pct)).v AS humidity_pct,
    max({'t': o.obs_time, 'v': o.pressure_in}) FILTER (WHERE o.pressure_in IS NOT NULL AND NOT isnan(o.pressure_in)).v AS pressure_in,
    max({'t': o.obs_time, 'v': o.visibility_mi}) FILTER (WHERE o.visibility_mi IS NOT NULL AND NOT isnan(o.visibility_mi)).v AS visibility_mi,
    max({'t': o.obs_time, 'v': o.wind_direction}) FILTER (WHERE o.wind_direction IS NOT NULL).v AS wind_direction,
    max({'t': o.obs_time, 'v': o.wind_speed_mph}) FILTER (WHERE o.wind_speed_mph IS NOT NULL AND NOT isnan(o.wind_speed_mph)).v AS wind_speed_mph,
    max({'t': o.obs_time, 'v': o.precipitation_in}) FILTER (WHERE o.precipitation_in IS NOT NULL AND NOT isnan(o.precipitation_in)).v AS precipitation_in,
    max({'t': o.obs_time, 'v': o.weather_condition}) FILTER (WHERE o.weather_condition IS NOT NULL).v AS weather_condition
  FROM a JOIN live_readings o ON o.airport_code = a.airport_code AND o.obs_time <= a.t AND o.obs_time >= a.t - INTERVAL 3 HOUR
    AND o.received_at <= a.received_at + INTERVAL 2 HOUR
  GROUP BY a.report_no
)
SELECT a.report_no, a.id, a.t,
  CASE WHEN a.temperature_f IS NOT NULL AND NOT isnan(a.temperature_f) THEN a.temperature_f ELSE best.temperature_f END AS temperature_f,
  CASE WHEN a.wind_chill_f IS NOT NULL AND NOT isnan(a.wind_chill_f) THEN a.wind_chill_f ELSE best.wind_chill_f END AS wind_chill_f,
  CASE WHEN a.humidity_pct IS NOT NULL AND NOT isnan(a.humidity_pct) THEN a.humidity_pct ELSE best.humidity_pct END AS humidity_pct,
  CASE WHEN a.pressure_in IS NOT NULL AND NOT isnan(a.pressure_in) THEN a.pressure_in ELSE best.pressure_in END AS pressure_in,
  CASE WHEN a.visibility_mi IS NOT NULL AND NOT isnan(a.visibility_mi) THEN a.visibility_mi ELSE best.visibility_mi END AS visibility_mi,
  CASE WHEN a.wind_direction IS NOT NULL THEN a.wind_direction ELSE best.wind_direction END AS wind_direction,
  CASE WHEN a.wind_speed_mph IS NOT NULL AND NOT isnan(a.wind_speed_mph) THEN a.wind_speed_mph ELSE best.wind_speed_mph END AS wind_speed_mph,
  CASE WHEN a.precipitation_in IS NOT NULL AND NOT isnan(a.precipitation_in) THEN a.precipitation_in ELSE best.precipitation_in END AS precipitation_in,
  CASE WHEN a.weather_condition IS NOT NULL THEN a.weather_condition ELSE best.weather_condition END AS weather_condition
FROM a LEFT JOIN best ON a.report_no = best.report_no
