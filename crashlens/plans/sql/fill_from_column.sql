-- Missing weather time from the start time.
SELECT id, source, tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, coalesce(weather_timestamp, start_time) AS weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight FROM accidents
