-- Accidents per calendar month, years pooled.
SELECT CAST(month(start_time) AS INTEGER) AS month, count(*) AS month_count FROM clean_accidents GROUP BY ALL
