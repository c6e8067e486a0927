-- Accidents per weather condition and severity.
SELECT weather_condition, severity, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
