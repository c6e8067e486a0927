-- Accidents per start hour.
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS hour_count FROM clean_accidents GROUP BY ALL
