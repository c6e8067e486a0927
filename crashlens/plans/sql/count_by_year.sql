-- Accidents per calendar year.
SELECT CAST(year(start_time) AS INTEGER) AS year, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
