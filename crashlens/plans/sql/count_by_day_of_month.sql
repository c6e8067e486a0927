-- Accidents per day of the month.
SELECT CAST(day(start_time) AS INTEGER) AS day_of_month, count(*) AS accidents_per_day_of_month FROM clean_accidents GROUP BY ALL
