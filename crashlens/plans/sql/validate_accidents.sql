-- Rows breaking a record rule, with the rule codes in order.
SELECT id, reasons FROM (
  SELECT id, list_filter([
    CASE WHEN end_time IS NULL THEN 'no_end' END,
    CASE WHEN CAST(epoch(date_trunc('second', end_time)) AS BIGINT) < CAST(epoch(date_trunc('second', start_time)) AS BIGINT) THEN 'negative_duration' END,
    CASE WHEN severity < 1 OR severity > 4 THEN 'bad_severity' END,
    CASE WHEN state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}') THEN 'bad_state' END,
    CASE WHEN start_lat < -90 OR start_lat > 90 OR start_lng < -180 OR start_lng > 180 THEN 'bad_position' END,
    CASE WHEN isnan(temperature_f) OR isnan(wind_chill_f) OR isnan(humidity_pct) OR isnan(pressure_in) OR isnan(visibility_mi) OR isnan(wind_speed_mph) OR isnan(precipitation_in)
              OR temperature_f > 140 OR temperature_f < -80 OR wind_speed_mph > 250
              OR humidity_pct < 0 OR humidity_pct > 100 THEN 'bad_reading' END
  ], lambda x: x IS NOT NULL) AS reasons FROM accidents
) WHERE len(reasons) > 0
