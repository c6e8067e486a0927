-- Weekday number (1 = Sunday) and English name of the start date.
SELECT id, CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week, dayname(start_time) AS weekday_name FROM accidents
