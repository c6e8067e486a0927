-- Highest row count of one value per state and state-filled column.
WITH v AS (
    SELECT 'city' AS column_name, state, city AS value FROM accidents WHERE city IS NOT NULL
    UNION ALL
    SELECT 'timezone' AS column_name, state, timezone AS value FROM accidents WHERE timezone IS NOT NULL
    UNION ALL
    SELECT 'zipcode' AS column_name, state, zipcode AS value FROM accidents WHERE zipcode IS NOT NULL
    UNION ALL
    SELECT 'airport_code' AS column_name, state, airport_code AS value FROM accidents WHERE airport_code IS NOT NULL
    UNION ALL
    SELECT 'number' AS column_name, state, CAST(number AS VARCHAR) AS value FROM accidents WHERE number IS NOT NULL AND NOT isnan(number)
)
SELECT column_name, state, max(n) AS max_count FROM (SELECT column_name, state, value, count(*) AS n FROM v GROUP BY ALL) GROUP BY ALL
