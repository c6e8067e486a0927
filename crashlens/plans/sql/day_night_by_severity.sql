-- Accidents by day/night and severity.
SELECT sunrise_sunset, severity, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
