-- Missing category flags filled with the table's most frequent value, ties to the smallest.
SELECT id, source, tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, coalesce(wind_direction, (SELECT arg_min(wind_direction, (-n, wind_direction)) FROM (SELECT wind_direction, count(*) AS n FROM accidents WHERE wind_direction IS NOT NULL GROUP BY ALL))) AS wind_direction, wind_speed_mph, precipitation_in, coalesce(weather_condition, (SELECT arg_min(weather_condition, (-n, weather_condition)) FROM (SELECT weather_condition, count(*) AS n FROM accidents WHERE weather_condition IS NOT NULL GROUP BY ALL))) AS weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, coalesce(sunrise_sunset, (SELECT arg_min(sunrise_sunset, (-n, sunrise_sunset)) FROM (SELECT sunrise_sunset, count(*) AS n FROM accidents WHERE sunrise_sunset IS NOT NULL GROUP BY ALL))) AS sunrise_sunset, coalesce(civil_twilight, (SELECT arg_min(civil_twilight, (-n, civil_twilight)) FROM (SELECT civil_twilight, count(*) AS n FROM accidents WHERE civil_twilight IS NOT NULL GROUP BY ALL))) AS civil_twilight, nautical_twilight, coalesce(astronomical_twilight, (SELECT arg_min(astronomical_twilight, (-n, astronomical_twilight)) FROM (SELECT astronomical_twilight, count(*) AS n FROM accidents WHERE astronomical_twilight IS NOT NULL GROUP BY ALL))) AS astronomical_twilight FROM accidents
