-- Accidents per (state, filled city, severity).
SELECT state, city, severity, count(*) AS city_severity_count FROM clean_accidents GROUP BY ALL
