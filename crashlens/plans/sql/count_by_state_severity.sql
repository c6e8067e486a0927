-- Accidents per state and severity.
SELECT state, severity, count(*) AS state_severity_count FROM clean_accidents GROUP BY ALL
