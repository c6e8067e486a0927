-- Missing airport_code filled with the state's most frequent value.
WITH vals AS (
    SELECT state, 'city' AS column_name, city AS v_text, NULL::DOUBLE AS v_num FROM accidents WHERE state IS NOT NULL AND city IS NOT NULL
    UNION ALL SELECT state, 'timezone', timezone, NULL FROM accidents WHERE state IS NOT NULL AND timezone IS NOT NULL
    UNION ALL SELECT state, 'zipcode', zipcode, NULL FROM accidents WHERE state IS NOT NULL AND zipcode IS NOT NULL
    UNION ALL SELECT state, 'airport_code', airport_code, NULL FROM accidents WHERE state IS NOT NULL AND airport_code IS NOT NULL
    UNION ALL SELECT state, 'number', NULL, number FROM accidents WHERE state IS NOT NULL AND number IS NOT NULL AND NOT isnan(number)
),
c AS (SELECT state, column_name, v_text, v_num, count(*) AS n FROM vals GROUP BY ALL),
m AS (SELECT state, column_name, max(n) AS mx FROM c GROUP BY ALL),
k AS (SELECT c.* FROM c JOIN m ON c.state = m.state AND c.column_name = m.column_name AND c.n = m.mx
      WHERE NOT (c.column_name = 'number' AND c.v_num IN (7000, 4791, 700, 1325, 2301, 6102, 6402, 6600, 274, 1938))),
modes AS (SELECT state, min(v_text) FILTER (WHERE column_name = 'city') AS m_city, min(v_text) FILTER (WHERE column_name = 'timezone') AS m_timezone,
  min(v_text) FILTER (WHERE column_name = 'zipcode') AS m_zipcode, min(v_text) FILTER (WHERE column_name = 'airport_code') AS m_airport_code,
  min(v_num) FILTER (WHERE column_name = 'number') AS m_number FROM k GROUP BY state)
SELECT a.id, a.source, a.tmc, a.severity, a.start_time, a.end_time, a.start_lat, a.start_lng, a.end_lat, a.end_lng, a.distance_mi, a.description, a.number, a.street, a.side, a.city, a.county, a.state, a.zipcode, a.country, a.timezone, coalesce(a.airport_code, m.m_airport_code) AS airport_code, a.weather_timestamp, a.temperature_f, a.wind_chill_f, a.humidity_pct, a.pressure_in, a.visibility_mi, a.wind_direction, a.wind_speed_mph, a.precipitation_in, a.weather_condition, a.amenity, a.bump, a.crossing, a.give_way, a.junction, a.no_exit, a.railway, a.roundabout, a.station, a.stop, a.traffic_calming, a.traffic_signal, a.turning_loop, a.sunrise_sunset, a.civil_twilight, a.nautical_twilight, a.astronomical_twilight FROM accidents a LEFT JOIN modes m ON a.state = m.state
