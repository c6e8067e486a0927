-- Model input: complete rows with a non-negative rounded duration, label and 31 inputs.
SELECT id, severity, tmc,
  CAST(distance_mi AS FLOAT) AS distance_mi, CAST(temperature_f AS FLOAT) AS temperature_f,
  CAST(humidity_pct AS FLOAT) AS humidity_pct, CAST(pressure_in AS FLOAT) AS pressure_in,
  CAST(visibility_mi AS FLOAT) AS visibility_mi,
  amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop,
  CAST(hour(start_time) AS INTEGER) AS hours, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
  CAST(day(start_time) AS INTEGER) AS day_of_month,
  source, side, wind_direction, weather_condition, sunrise_sunset, state, timezone
FROM complete_rows WHERE (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) >= 0
