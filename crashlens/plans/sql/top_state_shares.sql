-- The fifteen states with most accidents and their whole-percentage share.
WITH c AS (SELECT state, count(*) AS n FROM clean_accidents GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM c)
SELECT state, n AS count, CAST(((2000 * n + total) // (2 * total) + 5) // 10 AS DOUBLE) AS percentage,
       CAST(row_number() OVER (ORDER BY n DESC, state ASC NULLS FIRST) AS INTEGER) AS rank FROM c, t QUALIFY rank <= 15
