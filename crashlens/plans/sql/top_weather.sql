-- The ten weather conditions with most accidents.
WITH c AS (SELECT weather_condition, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL)
SELECT weather_condition, accidents_count, CAST(row_number() OVER (ORDER BY accidents_count DESC, weather_condition ASC NULLS FIRST) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
