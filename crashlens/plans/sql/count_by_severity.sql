-- Accidents per severity.
SELECT severity, count(*) AS severity_count FROM clean_accidents GROUP BY ALL
