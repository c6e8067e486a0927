-- Share of each severity, rounded to 3 decimals, as a percentage.
WITH c AS (SELECT severity, count(*) AS n FROM clean_accidents GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM c)
SELECT severity, n AS count, CAST((2000 * n + total) // (2 * total) AS DOUBLE) / 10 AS percentage FROM c, t
