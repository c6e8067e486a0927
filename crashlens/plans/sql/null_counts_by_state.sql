-- Rows and null count per state and column.
SELECT state, 'id' AS column_name, count(*) AS n_rows, CAST(count(*) - count(id) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'source' AS column_name, count(*) AS n_rows, CAST(count(*) - count(source) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'tmc' AS column_name, count(*) AS n_rows, CAST(count(*) - count(tmc) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'severity' AS column_name, count(*) AS n_rows, CAST(count(*) - count(severity) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'start_time' AS column_name, count(*) AS n_rows, CAST(count(*) - count(start_time) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'end_time' AS column_name, count(*) AS n_rows, CAST(count(*) - count(end_time) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'start_lat' AS column_name, count(*) AS n_rows, CAST(count(*) - count(start_lat) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'start_lng' AS column_name, count(*) AS n_rows, CAST(count(*) - count(start_lng) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'end_lat' AS column_name, count(*) AS n_rows, CAST(count(*) - count(end_lat) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'end_lng' AS column_name, count(*) AS n_rows, CAST(count(*) - count(end_lng) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'distance_mi' AS column_name, count(*) AS n_rows, CAST(count(*) - count(distance_mi) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'description' AS column_name, count(*) AS n_rows, CAST(count(*) - count(description) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'number' AS column_name, count(*) AS n_rows, CAST(count(*) - count(number) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'street' AS column_name, count(*) AS n_rows, CAST(count(*) - count(street) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'side' AS column_name, count(*) AS n_rows, CAST(count(*) - count(side) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'city' AS column_name, count(*) AS n_rows, CAST(count(*) - count(city) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'county' AS column_name, count(*) AS n_rows, CAST(count(*) - count(county) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'state' AS column_name, count(*) AS n_rows, CAST(count(*) - count(state) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'zipcode' AS column_name, count(*) AS n_rows, CAST(count(*) - count(zipcode) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'country' AS column_name, count(*) AS n_rows, CAST(count(*) - count(country) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'timezone' AS column_name, count(*) AS n_rows, CAST(count(*) - count(timezone) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'airport_code' AS column_name, count(*) AS n_rows, CAST(count(*) - count(airport_code) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'weather_timestamp' AS column_name, count(*) AS n_rows, CAST(count(*) - count(weather_timestamp) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'temperature_f' AS column_name, count(*) AS n_rows, CAST(count(*) - count(temperature_f) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'wind_chill_f' AS column_name, count(*) AS n_rows, CAST(count(*) - count(wind_chill_f) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'humidity_pct' AS column_name, count(*) AS n_rows, CAST(count(*) - count(humidity_pct) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'pressure_in' AS column_name, count(*) AS n_rows, CAST(count(*) - count(pressure_in) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'visibility_mi' AS column_name, count(*) AS n_rows, CAST(count(*) - count(visibility_mi) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'wind_direction' AS column_name, count(*) AS n_rows, CAST(count(*) - count(wind_direction) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'wind_speed_mph' AS column_name, count(*) AS n_rows, CAST(count(*) - count(wind_speed_mph) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'precipitation_in' AS column_name, count(*) AS n_rows, CAST(count(*) - count(precipitation_in) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'weather_condition' AS column_name, count(*) AS n_rows, CAST(count(*) - count(weather_condition) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'amenity' AS column_name, count(*) AS n_rows, CAST(count(*) - count(amenity) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'bump' AS column_name, count(*) AS n_rows, CAST(count(*) - count(bump) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'crossing' AS column_name, count(*) AS n_rows, CAST(count(*) - count(crossing) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'give_way' AS column_name, count(*) AS n_rows, CAST(count(*) - count(give_way) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'junction' AS column_name, count(*) AS n_rows, CAST(count(*) - count(junction) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'no_exit' AS column_name, count(*) AS n_rows, CAST(count(*) - count(no_exit) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'railway' AS column_name, count(*) AS n_rows, CAST(count(*) - count(railway) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'roundabout' AS column_name, count(*) AS n_rows, CAST(count(*) - count(roundabout) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'station' AS column_name, count(*) AS n_rows, CAST(count(*) - count(station) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'stop' AS column_name, count(*) AS n_rows, CAST(count(*) - count(stop) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'traffic_calming' AS column_name, count(*) AS n_rows, CAST(count(*) - count(traffic_calming) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'traffic_signal' AS column_name, count(*) AS n_rows, CAST(count(*) - count(traffic_signal) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'turning_loop' AS column_name, count(*) AS n_rows, CAST(count(*) - count(turning_loop) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'sunrise_sunset' AS column_name, count(*) AS n_rows, CAST(count(*) - count(sunrise_sunset) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'civil_twilight' AS column_name, count(*) AS n_rows, CAST(count(*) - count(civil_twilight) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'nautical_twilight' AS column_name, count(*) AS n_rows, CAST(count(*) - count(nautical_twilight) AS BIGINT) AS n_null FROM accidents GROUP BY state
UNION ALL
SELECT state, 'astronomical_twilight' AS column_name, count(*) AS n_rows, CAST(count(*) - count(astronomical_twilight) AS BIGINT) AS n_null FROM accidents GROUP BY state
