-- Percentage of each severity within its state.
WITH c AS (SELECT state, severity, count(*) AS n FROM clean_accidents GROUP BY ALL)
SELECT c.state, c.severity, c.n AS count, 100.0 * c.n / (SELECT sum(n) FROM c AS d WHERE d.state IS NOT DISTINCT FROM c.state) AS pct_of_state FROM c
