-- Share of each state, rounded to 3 decimals then to a whole percentage, half up.
WITH c AS (SELECT state, count(*) AS n FROM clean_accidents GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM c)
SELECT state, n AS count, CAST(((2000 * n + total) // (2 * total) + 5) // 10 AS DOUBLE) AS percentage FROM c, t
