-- Accidents per weekday (1 = Sunday) and hour.
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
