-- Airport codes of accidents that are not known stations.
SELECT airport_code, count(*) AS n_rows FROM accidents
WHERE airport_code IS NOT NULL AND airport_code NOT IN (SELECT airport_code FROM airports) GROUP BY ALL
