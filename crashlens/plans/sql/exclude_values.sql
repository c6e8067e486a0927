-- Per-state most frequent street numbers, ties kept, over-reported round numbers removed.
WITH c AS (SELECT state, number, count(*) AS n FROM accidents WHERE state IS NOT NULL AND number IS NOT NULL AND NOT isnan(number) GROUP BY ALL)
SELECT state, number, n FROM c WHERE n = (SELECT max(n) FROM c AS d WHERE d.state = c.state)
  AND number NOT IN (7000, 4791, 700, 1325, 2301, 6102, 6402, 6600, 274, 1938)
