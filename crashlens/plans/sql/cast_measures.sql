-- Five measures as 32-bit floats.
SELECT id, source, tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, CAST(distance_mi AS FLOAT) AS distance_mi, description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, CAST(temperature_f AS FLOAT) AS temperature_f, wind_chill_f, CAST(humidity_pct AS FLOAT) AS humidity_pct, CAST(pressure_in AS FLOAT) AS pressure_in, CAST(visibility_mi AS FLOAT) AS visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight FROM accidents
