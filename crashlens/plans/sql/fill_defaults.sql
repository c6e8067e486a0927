-- 201 in a missing code, 'Accident' in a missing description.
SELECT id, source, CASE WHEN tmc IS NULL OR isnan(tmc) THEN 201.0 ELSE tmc END AS tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, coalesce(description, 'Accident') AS description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight FROM accidents
