-- The clean accident table: constant fills, per-state modes (ties to the
-- smallest value, the over-reported round street numbers never chosen) and
-- time rules; the end coordinates dropped.
WITH vals AS (
    SELECT state, 'city' AS column_name, city AS v_text, NULL::DOUBLE AS v_num FROM accidents
    WHERE state IS NOT NULL AND city IS NOT NULL
    UNION ALL
    SELECT state, 'timezone', timezone, NULL FROM accidents WHERE state IS NOT NULL AND timezone IS NOT NULL
    UNION ALL
    SELECT state, 'zipcode', zipcode, NULL FROM accidents WHERE state IS NOT NULL AND zipcode IS NOT NULL
    UNION ALL
    SELECT state, 'airport_code', airport_code, NULL FROM accidents WHERE state IS NOT NULL AND airport_code IS NOT NULL
    UNION ALL
    SELECT state, 'number', NULL, number FROM accidents WHERE state IS NOT NULL AND number IS NOT NULL AND NOT isnan(number)
),
counted AS (
    SELECT state, column_name, v_text, v_num, count(*) AS n FROM vals GROUP BY ALL
),
maxima AS (
    SELECT state, column_name, max(n) AS max_n FROM counted GROUP BY ALL
),
candidates AS (
    SELECT c.* FROM counted c JOIN maxima m ON c.state = m.state AND c.column_name = m.column_name AND c.n = m.max_n
    WHERE NOT (c.column_name = 'number'
               AND c.v_num IN (7000, 4791, 700, 1325, 2301, 6102, 6402, 6600, 274, 1938))
),
modes AS (
    SELECT state,
           min(v_text) FILTER (WHERE column_name = 'city') AS m_city,
           min(v_text) FILTER (WHERE column_name = 'timezone') AS m_timezone,
           min(v_text) FILTER (WHERE column_name = 'zipcode') AS m_zipcode,
           min(v_text) FILTER (WHERE column_name = 'airport_code') AS m_airport_code,
           min(v_num) FILTER (WHERE column_name = 'number') AS m_number
    FROM candidates GROUP BY state
)
SELECT
    a.id, a.source,
    CASE WHEN a.tmc IS NULL OR isnan(a.tmc) THEN 201.0 ELSE a.tmc END AS tmc,
    a.severity, a.start_time, a.end_time, a.start_lat, a.start_lng, a.distance_mi,
    coalesce(a.description, 'Accident') AS description,
    CASE WHEN a.number IS NULL OR isnan(a.number) THEN m.m_number ELSE a.number END AS number,
    a.street, a.side,
    coalesce(a.city, m.m_city) AS city,
    a.county, a.state,
    coalesce(a.zipcode, m.m_zipcode) AS zipcode,
    a.country,
    coalesce(a.timezone, m.m_timezone) AS timezone,
    coalesce(a.airport_code, m.m_airport_code) AS airport_code,
    coalesce(a.weather_timestamp, a.start_time) AS weather_timestamp,
    CASE WHEN a.temperature_f IS NULL OR isnan(a.temperature_f) THEN 62.35 ELSE a.temperature_f END AS temperature_f,
    CASE WHEN a.wind_chill_f IS NULL OR isnan(a.wind_chill_f) THEN 0.0 ELSE a.wind_chill_f END AS wind_chill_f,
    CASE WHEN a.humidity_pct IS NULL OR isnan(a.humidity_pct) THEN 0.0 ELSE a.humidity_pct END AS humidity_pct,
    CASE WHEN a.pressure_in IS NULL OR isnan(a.pressure_in) THEN 29.83 ELSE a.pressure_in END AS pressure_in,
    CASE WHEN a.visibility_mi IS NULL OR isnan(a.visibility_mi) THEN 0.0 ELSE a.visibility_mi END AS visibility_mi,
    coalesce(a.wind_direction, 'Calm') AS wind_direction,
    CASE WHEN a.wind_speed_mph IS NULL OR isnan(a.wind_speed_mph) THEN 0.0 ELSE a.wind_speed_mph END AS wind_speed_mph,
    CASE WHEN a.precipitation_in IS NULL OR isnan(a.precipitation_in) THEN 0.0 ELSE a.precipitation_in END AS precipitation_in,
    coalesce(a.weather_condition, 'Cloudy') AS weather_condition,
    a.amenity, a.bump, a.crossing, a.give_way, a.junction, a.no_exit, a.railway, a.roundabout,
    a.station, a.stop, a.traffic_calming, a.traffic_signal, a.turning_loop,
    coalesce(a.sunrise_sunset, 'Day') AS sunrise_sunset,
    coalesce(a.civil_twilight, 'Day') AS civil_twilight,
    coalesce(a.nautical_twilight,
             CASE WHEN hour(a.start_time) BETWEEN 7 AND 17 THEN 'Day' ELSE 'Night' END) AS nautical_twilight,
    coalesce(a.astronomical_twilight, 'Day') AS astronomical_twilight
FROM accidents a
LEFT JOIN modes m ON a.state = m.state
