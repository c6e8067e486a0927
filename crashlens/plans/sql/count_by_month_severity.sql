-- Accidents per calendar month and severity.
SELECT CAST(month(start_time) AS INTEGER) AS month, severity, count(*) AS month_severity_count FROM clean_accidents GROUP BY ALL
