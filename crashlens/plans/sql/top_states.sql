-- The ten states with most accidents.
WITH c AS (SELECT state, count(*) AS state_count FROM clean_accidents GROUP BY ALL)
SELECT state, state_count, CAST(row_number() OVER (ORDER BY state_count DESC, state ASC NULLS FIRST) AS INTEGER) AS rank FROM c QUALIFY rank <= 10
