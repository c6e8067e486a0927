-- Accidents per state.
SELECT state, count(*) AS state_count FROM clean_accidents GROUP BY state
