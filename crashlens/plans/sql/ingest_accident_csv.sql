-- Typed rows of the good lines of the raw CSV extracts, fields bound by header name.
WITH headers AS (
  SELECT file_name, line AS header,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,"]*)', 1), lambda t: CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END) AS names
  FROM accident_csv_lines WHERE line_no = 1
),
data AS (
  SELECT l.file_name, l.line_no, l.line, h.header, h.names,
         regexp_extract_all(',' || l.line, ',("[^"]*(?:""[^"]*)*"|[^,"]*)', 1) AS tokens
  FROM accident_csv_lines l LEFT JOIN headers h ON l.file_name = h.file_name
  WHERE l.line_no > 1
),
bound AS (
  SELECT file_name, line_no, line, header, names, tokens,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'ID')] AS t)) AS v_id,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Source')] AS t)) AS v_source,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'TMC')] AS t)) AS v_tmc,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Severity')] AS t)) AS v_severity,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Start_Time')] AS t)) AS v_start_time,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'End_Time')] AS t)) AS v_end_time,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Start_Lat')] AS t)) AS v_start_lat,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Start_Lng')] AS t)) AS v_start_lng,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'End_Lat')] AS t)) AS v_end_lat,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'End_Lng')] AS t)) AS v_end_lng,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Distance(mi)')] AS t)) AS v_distance_mi,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Description')] AS t)) AS v_description,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Number')] AS t)) AS v_number,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Street')] AS t)) AS v_street,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Side')] AS t)) AS v_side,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'City')] AS t)) AS v_city,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'County')] AS t)) AS v_county,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'State')] AS t)) AS v_state,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Zipcode')] AS t)) AS v_zipcode,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Country')] AS t)) AS v_country,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Timezone')] AS t)) AS v_timezone,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Airport_Code')] AS t)) AS v_airport_code,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Weather_Timestamp')] AS t)) AS v_weather_timestamp,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Temperature(F)')] AS t)) AS v_temperature_f,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Wind_Chill(F)')] AS t)) AS v_wind_chill_f,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Humidity(%)')] AS t)) AS v_humidity_pct,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Pressure(in)')] AS t)) AS v_pressure_in,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Visibility(mi)')] AS t)) AS v_visibility_mi,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Wind_Direction')] AS t)) AS v_wind_direction,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Wind_Speed(mph)')] AS t)) AS v_wind_speed_mph,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Precipitation(in)')] AS t)) AS v_precipitation_in,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Weather_Condition')] AS t)) AS v_weather_condition,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Amenity')] AS t)) AS v_amenity,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Bump')] AS t)) AS v_bump,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Crossing')] AS t)) AS v_crossing,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Give_Way')] AS t)) AS v_give_way,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Junction')] AS t)) AS v_junction,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'No_Exit')] AS t)) AS v_no_exit,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Railway')] AS t)) AS v_railway,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Roundabout')] AS t)) AS v_roundabout,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Station')] AS t)) AS v_station,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Stop')] AS t)) AS v_stop,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Traffic_Calming')] AS t)) AS v_traffic_calming,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Traffic_Signal')] AS t)) AS v_traffic_signal,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Turning_Loop')] AS t)) AS v_turning_loop,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Sunrise_Sunset')] AS t)) AS v_sunrise_sunset,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Civil_Twilight')] AS t)) AS v_civil_twilight,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Nautical_Twilight')] AS t)) AS v_nautical_twilight,
    (SELECT CASE WHEN t = '' THEN NULL WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END FROM (SELECT tokens[list_position(names, 'Astronomical_Twilight')] AS t)) AS v_astronomical_twilight
  FROM data
),
checked AS (
  SELECT *,
    trim(line) = '' OR line = header AS skip,
    header IS NULL OR NOT regexp_full_match(line, '(?:"[^"]*(?:""[^"]*)*"|[^,"]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^,"]*))*') OR len(tokens) <> len(names)
      OR (v_tmc IS NOT NULL AND NOT (regexp_full_match(v_tmc, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_severity IS NOT NULL AND NOT (regexp_full_match(v_severity, '[+-]?\d+') AND TRY_CAST(v_severity AS INTEGER) IS NOT NULL))
      OR (v_start_time IS NOT NULL AND NOT (regexp_full_match(v_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(v_start_time AS TIMESTAMP) IS NOT NULL))
      OR (v_end_time IS NOT NULL AND NOT (regexp_full_match(v_end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(v_end_time AS TIMESTAMP) IS NOT NULL))
      OR (v_start_lat IS NOT NULL AND NOT (regexp_full_match(v_start_lat, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_start_lng IS NOT NULL AND NOT (regexp_full_match(v_start_lng, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_end_lat IS NOT NULL AND NOT (regexp_full_match(v_end_lat, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_end_lng IS NOT NULL AND NOT (regexp_full_match(v_end_lng, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_distance_mi IS NOT NULL AND NOT (regexp_full_match(v_distance_mi, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_number IS NOT NULL AND NOT (regexp_full_match(v_number, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_weather_timestamp IS NOT NULL AND NOT (regexp_full_match(v_weather_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(v_weather_timestamp AS TIMESTAMP) IS NOT NULL))
      OR (v_temperature_f IS NOT NULL AND NOT (regexp_full_match(v_temperature_f, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_wind_chill_f IS NOT NULL AND NOT (regexp_full_match(v_wind_chill_f, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_humidity_pct IS NOT NULL AND NOT (regexp_full_match(v_humidity_pct, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_pressure_in IS NOT NULL AND NOT (regexp_full_match(v_pressure_in, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_visibility_mi IS NOT NULL AND NOT (regexp_full_match(v_visibility_mi, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_wind_speed_mph IS NOT NULL AND NOT (regexp_full_match(v_wind_speed_mph, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_precipitation_in IS NOT NULL AND NOT (regexp_full_match(v_precipitation_in, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)')))
      OR (v_amenity IS NOT NULL AND v_amenity NOT IN ('True', 'False'))
      OR (v_bump IS NOT NULL AND v_bump NOT IN ('True', 'False'))
      OR (v_crossing IS NOT NULL AND v_crossing NOT IN ('True', 'False'))
      OR (v_give_way IS NOT NULL AND v_give_way NOT IN ('True', 'False'))
      OR (v_junction IS NOT NULL AND v_junction NOT IN ('True', 'False'))
      OR (v_no_exit IS NOT NULL AND v_no_exit NOT IN ('True', 'False'))
      OR (v_railway IS NOT NULL AND v_railway NOT IN ('True', 'False'))
      OR (v_roundabout IS NOT NULL AND v_roundabout NOT IN ('True', 'False'))
      OR (v_station IS NOT NULL AND v_station NOT IN ('True', 'False'))
      OR (v_stop IS NOT NULL AND v_stop NOT IN ('True', 'False'))
      OR (v_traffic_calming IS NOT NULL AND v_traffic_calming NOT IN ('True', 'False'))
      OR (v_traffic_signal IS NOT NULL AND v_traffic_signal NOT IN ('True', 'False'))
      OR (v_turning_loop IS NOT NULL AND v_turning_loop NOT IN ('True', 'False')) AS is_bad
  FROM bound
)
SELECT file_name, line_no,
  v_id AS id,
  v_source AS source,
  CASE WHEN regexp_full_match(v_tmc, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_tmc AS DOUBLE) END AS tmc,
  CASE WHEN regexp_full_match(v_severity, '[+-]?\d+') AND TRY_CAST(v_severity AS INTEGER) IS NOT NULL THEN TRY_CAST(v_severity AS INTEGER) END AS severity,
  CASE WHEN regexp_full_match(v_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(v_start_time AS TIMESTAMP) IS NOT NULL THEN TRY_CAST(v_start_time AS TIMESTAMP) END AS start_time,
  CASE WHEN regexp_full_match(v_end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(v_end_time AS TIMESTAMP) IS NOT NULL THEN TRY_CAST(v_end_time AS TIMESTAMP) END AS end_time,
  CASE WHEN regexp_full_match(v_start_lat, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_start_lat AS DOUBLE) END AS start_lat,
  CASE WHEN regexp_full_match(v_start_lng, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_start_lng AS DOUBLE) END AS start_lng,
  CASE WHEN regexp_full_match(v_end_lat, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_end_lat AS DOUBLE) END AS end_lat,
  CASE WHEN regexp_full_match(v_end_lng, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_end_lng AS DOUBLE) END AS end_lng,
  CASE WHEN regexp_full_match(v_distance_mi, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_distance_mi AS DOUBLE) END AS distance_mi,
  v_description AS description,
  CASE WHEN regexp_full_match(v_number, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_number AS DOUBLE) END AS number,
  v_street AS street,
  v_side AS side,
  v_city AS city,
  v_county AS county,
  v_state AS state,
  v_zipcode AS zipcode,
  v_country AS country,
  v_timezone AS timezone,
  v_airport_code AS airport_code,
  CASE WHEN regexp_full_match(v_weather_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND TRY_CAST(v_weather_timestamp AS TIMESTAMP) IS NOT NULL THEN TRY_CAST(v_weather_timestamp AS TIMESTAMP) END AS weather_timestamp,
  CASE WHEN regexp_full_match(v_temperature_f, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_temperature_f AS DOUBLE) END AS temperature_f,
  CASE WHEN regexp_full_match(v_wind_chill_f, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_wind_chill_f AS DOUBLE) END AS wind_chill_f,
  CASE WHEN regexp_full_match(v_humidity_pct, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_humidity_pct AS DOUBLE) END AS humidity_pct,
  CASE WHEN regexp_full_match(v_pressure_in, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_pressure_in AS DOUBLE) END AS pressure_in,
  CASE WHEN regexp_full_match(v_visibility_mi, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_visibility_mi AS DOUBLE) END AS visibility_mi,
  v_wind_direction AS wind_direction,
  CASE WHEN regexp_full_match(v_wind_speed_mph, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_wind_speed_mph AS DOUBLE) END AS wind_speed_mph,
  CASE WHEN regexp_full_match(v_precipitation_in, '(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)') THEN TRY_CAST(v_precipitation_in AS DOUBLE) END AS precipitation_in,
  v_weather_condition AS weather_condition,
  CASE v_amenity WHEN 'True' THEN true WHEN 'False' THEN false END AS amenity,
  CASE v_bump WHEN 'True' THEN true WHEN 'False' THEN false END AS bump,
  CASE v_crossing WHEN 'True' THEN true WHEN 'False' THEN false END AS crossing,
  CASE v_give_way WHEN 'True' THEN true WHEN 'False' THEN false END AS give_way,
  CASE v_junction WHEN 'True' THEN true WHEN 'False' THEN false END AS junction,
  CASE v_no_exit WHEN 'True' THEN true WHEN 'False' THEN false END AS no_exit,
  CASE v_railway WHEN 'True' THEN true WHEN 'False' THEN false END AS railway,
  CASE v_roundabout WHEN 'True' THEN true WHEN 'False' THEN false END AS roundabout,
  CASE v_station WHEN 'True' THEN true WHEN 'False' THEN false END AS station,
  CASE v_stop WHEN 'True' THEN true WHEN 'False' THEN false END AS stop,
  CASE v_traffic_calming WHEN 'True' THEN true WHEN 'False' THEN false END AS traffic_calming,
  CASE v_traffic_signal WHEN 'True' THEN true WHEN 'False' THEN false END AS traffic_signal,
  CASE v_turning_loop WHEN 'True' THEN true WHEN 'False' THEN false END AS turning_loop,
  v_sunrise_sunset AS sunrise_sunset,
  v_civil_twilight AS civil_twilight,
  v_nautical_twilight AS nautical_twilight,
  v_astronomical_twilight AS astronomical_twilight
FROM checked WHERE NOT coalesce(skip, false) AND NOT is_bad
