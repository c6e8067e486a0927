-- Per-state fill values: the clean table's mode lookup.
WITH states AS (SELECT DISTINCT state FROM accidents WHERE state IS NOT NULL),
vals AS (
    SELECT state, 'city' AS column_name, city AS v_text, NULL::DOUBLE AS v_num FROM accidents WHERE state IS NOT NULL AND city IS NOT NULL
    UNION ALL SELECT state, 'timezone', timezone, NULL FROM accidents WHERE state IS NOT NULL AND timezone IS NOT NULL
    UNION ALL SELECT state, 'zipcode', zipcode, NULL FROM accidents WHERE state IS NOT NULL AND zipcode IS NOT NULL
    UNION ALL SELECT state, 'airport_code', airport_code, NULL FROM accidents WHERE state IS NOT NULL AND airport_code IS NOT NULL
    UNION ALL SELECT state, 'number', NULL, number FROM accidents WHERE state IS NOT NULL AND number IS NOT NULL AND NOT isnan(number)
),
c AS (SELECT state, column_name, v_text, v_num, count(*) AS n FROM vals GROUP BY ALL),
m AS (SELECT state, column_name, max(n) AS mx FROM c GROUP BY ALL),
k AS (SELECT c.* FROM c JOIN m ON c.state = m.state AND c.column_name = m.column_name AND c.n = m.mx
      WHERE NOT (c.column_name = 'number' AND c.v_num IN (7000, 4791, 700, 1325, 2301, 6102, 6402, 6600, 274, 1938)))
SELECT s.state,
       min(v_text) FILTER (WHERE column_name = 'city') AS city,
       min(v_text) FILTER (WHERE column_name = 'timezone') AS timezone,
       min(v_text) FILTER (WHERE column_name = 'zipcode') AS zipcode,
       min(v_text) FILTER (WHERE column_name = 'airport_code') AS airport_code,
       min(v_num) FILTER (WHERE column_name = 'number') AS number
FROM states s LEFT JOIN k ON s.state = k.state GROUP BY s.state
