-- Clean rows without any null or NaN.
SELECT * FROM clean_accidents WHERE id IS NOT NULL AND source IS NOT NULL AND tmc IS NOT NULL AND severity IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND distance_mi IS NOT NULL AND description IS NOT NULL AND number IS NOT NULL AND street IS NOT NULL AND side IS NOT NULL AND city IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL AND zipcode IS NOT NULL AND country IS NOT NULL AND timezone IS NOT NULL AND airport_code IS NOT NULL AND weather_timestamp IS NOT NULL AND temperature_f IS NOT NULL AND wind_chill_f IS NOT NULL AND humidity_pct IS NOT NULL AND pressure_in IS NOT NULL AND visibility_mi IS NOT NULL AND wind_direction IS NOT NULL AND wind_speed_mph IS NOT NULL AND precipitation_in IS NOT NULL AND weather_condition IS NOT NULL AND amenity IS NOT NULL AND bump IS NOT NULL AND crossing IS NOT NULL AND give_way IS NOT NULL AND junction IS NOT NULL AND no_exit IS NOT NULL AND railway IS NOT NULL AND roundabout IS NOT NULL AND station IS NOT NULL AND stop IS NOT NULL AND traffic_calming IS NOT NULL AND traffic_signal IS NOT NULL AND turning_loop IS NOT NULL AND sunrise_sunset IS NOT NULL AND civil_twilight IS NOT NULL AND nautical_twilight IS NOT NULL AND astronomical_twilight IS NOT NULL AND NOT isnan(tmc) AND NOT isnan(start_lat) AND NOT isnan(start_lng) AND NOT isnan(distance_mi) AND NOT isnan(number) AND NOT isnan(temperature_f) AND NOT isnan(wind_chill_f) AND NOT isnan(humidity_pct) AND NOT isnan(pressure_in) AND NOT isnan(visibility_mi) AND NOT isnan(wind_speed_mph) AND NOT isnan(precipitation_in)
