-- Accidents per English weekday name.
SELECT dayname(start_time) AS day_of_week, count(*) AS accidents_per_weekday FROM clean_accidents GROUP BY ALL
