-- Numbering of the seven category inputs, most frequent first, ties by value.
WITH v AS (
  SELECT 'source' AS column_name, source AS value FROM model_features
  UNION ALL
  SELECT 'side' AS column_name, side AS value FROM model_features
  UNION ALL
  SELECT 'wind_direction' AS column_name, wind_direction AS value FROM model_features
  UNION ALL
  SELECT 'weather_condition' AS column_name, weather_condition AS value FROM model_features
  UNION ALL
  SELECT 'sunrise_sunset' AS column_name, sunrise_sunset AS value FROM model_features
  UNION ALL
  SELECT 'state' AS column_name, state AS value FROM model_features
  UNION ALL
  SELECT 'timezone' AS column_name, timezone AS value FROM model_features
), c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) - 1 AS INTEGER) AS idx FROM c
