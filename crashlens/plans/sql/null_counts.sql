-- Null count of every raw column.
SELECT CAST(count(*) - count(id) AS BIGINT) AS id, CAST(count(*) - count(source) AS BIGINT) AS source, CAST(count(*) - count(tmc) AS BIGINT) AS tmc, CAST(count(*) - count(severity) AS BIGINT) AS severity, CAST(count(*) - count(start_time) AS BIGINT) AS start_time, CAST(count(*) - count(end_time) AS BIGINT) AS end_time, CAST(count(*) - count(start_lat) AS BIGINT) AS start_lat, CAST(count(*) - count(start_lng) AS BIGINT) AS start_lng, CAST(count(*) - count(end_lat) AS BIGINT) AS end_lat, CAST(count(*) - count(end_lng) AS BIGINT) AS end_lng, CAST(count(*) - count(distance_mi) AS BIGINT) AS distance_mi, CAST(count(*) - count(description) AS BIGINT) AS description, CAST(count(*) - count(number) AS BIGINT) AS number, CAST(count(*) - count(street) AS BIGINT) AS street, CAST(count(*) - count(side) AS BIGINT) AS side, CAST(count(*) - count(city) AS BIGINT) AS city, CAST(count(*) - count(county) AS BIGINT) AS county, CAST(count(*) - count(state) AS BIGINT) AS state, CAST(count(*) - count(zipcode) AS BIGINT) AS zipcode, CAST(count(*) - count(country) AS BIGINT) AS country, CAST(count(*) - count(timezone) AS BIGINT) AS timezone, CAST(count(*) - count(airport_code) AS BIGINT) AS airport_code, CAST(count(*) - count(weather_timestamp) AS BIGINT) AS weather_timestamp, CAST(count(*) - count(temperature_f) AS BIGINT) AS temperature_f, CAST(count(*) - count(wind_chill_f) AS BIGINT) AS wind_chill_f, CAST(count(*) - count(humidity_pct) AS BIGINT) AS humidity_pct, CAST(count(*) - count(pressure_in) AS BIGINT) AS pressure_in, CAST(count(*) - count(visibility_mi) AS BIGINT) AS visibility_mi, CAST(count(*) - count(wind_direction) AS BIGINT) AS wind_direction, CAST(count(*) - count(wind_speed_mph) AS BIGINT) AS wind_speed_mph, CAST(count(*) - count(precipitation_in) AS BIGINT) AS precipitation_in, CAST(count(*) - count(weather_condition) AS BIGINT) AS weather_condition, CAST(count(*) - count(amenity) AS BIGINT) AS amenity, CAST(count(*) - count(bump) AS BIGINT) AS bump, CAST(count(*) - count(crossing) AS BIGINT) AS crossing, CAST(count(*) - count(give_way) AS BIGINT) AS give_way, CAST(count(*) - count(junction) AS BIGINT) AS junction, CAST(count(*) - count(no_exit) AS BIGINT) AS no_exit, CAST(count(*) - count(railway) AS BIGINT) AS railway, CAST(count(*) - count(roundabout) AS BIGINT) AS roundabout, CAST(count(*) - count(station) AS BIGINT) AS station, CAST(count(*) - count(stop) AS BIGINT) AS stop, CAST(count(*) - count(traffic_calming) AS BIGINT) AS traffic_calming, CAST(count(*) - count(traffic_signal) AS BIGINT) AS traffic_signal, CAST(count(*) - count(turning_loop) AS BIGINT) AS turning_loop, CAST(count(*) - count(sunrise_sunset) AS BIGINT) AS sunrise_sunset, CAST(count(*) - count(civil_twilight) AS BIGINT) AS civil_twilight, CAST(count(*) - count(nautical_twilight) AS BIGINT) AS nautical_twilight, CAST(count(*) - count(astronomical_twilight) AS BIGINT) AS astronomical_twilight FROM accidents
