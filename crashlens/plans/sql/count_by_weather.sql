-- Accidents per filled weather condition.
SELECT weather_condition, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
