-- Missing temperature and pressure filled with their rounded means.
SELECT id, source, tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, CASE WHEN temperature_f IS NULL OR isnan(temperature_f) THEN (SELECT round(avg(temperature_f) FILTER (WHERE NOT isnan(temperature_f)), 2) FROM accidents) ELSE temperature_f END AS temperature_f, wind_chill_f, humidity_pct, CASE WHEN pressure_in IS NULL OR isnan(pressure_in) THEN (SELECT round(avg(pressure_in) FILTER (WHERE NOT isnan(pressure_in)), 2) FROM accidents) ELSE pressure_in END AS pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight FROM accidents
