-- Accidents per (state, filled city).
SELECT state, city, count(*) AS city_count FROM clean_accidents GROUP BY ALL
