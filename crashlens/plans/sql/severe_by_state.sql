-- Severity-4 accidents per state.
SELECT state, count(*) AS severe_count FROM clean_accidents WHERE severity = 4 GROUP BY ALL
