-- Calendar parts of the start time.
SELECT id, CAST(hour(start_time) AS INTEGER) AS hours, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week, CAST(day(start_time) AS INTEGER) AS day_of_month FROM accidents
