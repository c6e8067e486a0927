WITH newest AS (
  SELECT *, {'severity': severity, 'start_time': start_time, 'end_time': end_time, 'city': city, 'state': state, 'airport_code': airport_code, 'weather_timestamp': weather_timestamp, 'temperature_f': temperature_f, 'wind_chill_f': wind_chill_f, 'humidity_pct': humidity_pct, 'pressure_in': pressure_in, 'visibility_mi': visibility_mi, 'wind_direction': wind_direction, 'wind_speed_mph': wind_speed_mph, 'precipitation_in': precipitation_in, 'weather_condition': weather_condition} AS content
  FROM live_reports QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY report_no DESC) = 1),
marked AS (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY received_at) AS earlier FROM newest)
SELECT id, received_at AS valid_from, lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS valid_to, severity, start_time, end_time, city, state, airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition
FROM marked WHERE content IS DISTINCT FROM earlier
