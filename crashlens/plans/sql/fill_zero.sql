-- Zero in missing humidity, precipitation, wind chill, wind speed and visibility.
SELECT id, source, tmc, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, number, street, side, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, temperature_f, CASE WHEN wind_chill_f IS NULL OR isnan(wind_chill_f) THEN 0.0 ELSE wind_chill_f END AS wind_chill_f, CASE WHEN humidity_pct IS NULL OR isnan(humidity_pct) THEN 0.0 ELSE humidity_pct END AS humidity_pct, pressure_in, CASE WHEN visibility_mi IS NULL OR isnan(visibility_mi) THEN 0.0 ELSE visibility_mi END AS visibility_mi, wind_direction, CASE WHEN wind_speed_mph IS NULL OR isnan(wind_speed_mph) THEN 0.0 ELSE wind_speed_mph END AS wind_speed_mph, CASE WHEN precipitation_in IS NULL OR isnan(precipitation_in) THEN 0.0 ELSE precipitation_in END AS precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight FROM accidents
