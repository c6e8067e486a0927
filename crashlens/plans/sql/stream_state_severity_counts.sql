-- Accidents per state and severity over the raw table.
SELECT state, severity, count(*) AS state_severity_count FROM accidents GROUP BY ALL
