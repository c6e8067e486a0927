-- Missing nautical twilight from the start hour.
SELECT id, source, tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, coalesce(nautical_twilight, CASE WHEN hour(start_time) BETWEEN 7 AND 17 THEN 'Day' ELSE 'Night' END) AS nautical_twilight, astronomical_twilight FROM accidents
