-- Accidents per (year, month).
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
