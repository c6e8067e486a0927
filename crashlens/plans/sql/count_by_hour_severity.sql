-- Accidents per start hour and severity.
SELECT CAST(hour(start_time) AS INTEGER) AS hour, severity, count(*) AS hour_severity_count FROM clean_accidents GROUP BY ALL
