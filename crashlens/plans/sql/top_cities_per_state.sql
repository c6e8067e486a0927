-- The three cities with most accidents in each state.
WITH c AS (SELECT state, city, count(*) AS city_count FROM clean_accidents GROUP BY ALL)
SELECT state, city, city_count, CAST(row_number() OVER (PARTITION BY state ORDER BY city_count DESC, city ASC NULLS FIRST) AS INTEGER) AS rank FROM c QUALIFY rank <= 3
