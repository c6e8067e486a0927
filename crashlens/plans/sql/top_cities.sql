-- The ten (state, city) pairs with most accidents.
WITH c AS (SELECT state, city, count(*) AS city_count FROM clean_accidents GROUP BY ALL)
SELECT state, city, city_count, CAST(row_number() OVER (ORDER BY city_count DESC, state ASC NULLS FIRST, city ASC NULLS FIRST) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
