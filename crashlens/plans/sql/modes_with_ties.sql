-- Every most frequent value per state of the five state-filled columns.
WITH v AS (
    SELECT 'city' AS column_name, state, city AS value FROM accidents WHERE state IS NOT NULL AND city IS NOT NULL
    UNION ALL
    SELECT 'timezone' AS column_name, state, timezone AS value FROM accidents WHERE state IS NOT NULL AND timezone IS NOT NULL
    UNION ALL
    SELECT 'zipcode' AS column_name, state, zipcode AS value FROM accidents WHERE state IS NOT NULL AND zipcode IS NOT NULL
    UNION ALL
    SELECT 'airport_code' AS column_name, state, airport_code AS value FROM accidents WHERE state IS NOT NULL AND airport_code IS NOT NULL
    UNION ALL
    SELECT 'number' AS column_name, state, CAST(number AS VARCHAR) AS value FROM accidents WHERE state IS NOT NULL AND number IS NOT NULL AND NOT isnan(number)
),
c AS (SELECT column_name, state, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, state, value, n FROM c
WHERE n = (SELECT max(n) FROM c AS d WHERE d.column_name = c.column_name AND d.state = c.state)
