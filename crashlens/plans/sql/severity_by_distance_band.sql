-- Accidents and severe share per band of affected road length.
WITH b AS (
  SELECT severity,
    CASE WHEN distance_mi IS NULL OR isnan(distance_mi) THEN NULL
         WHEN distance_mi < 0.01 THEN 0 WHEN distance_mi < 0.1 THEN 1 WHEN distance_mi < 0.5 THEN 2
         WHEN distance_mi < 1.0 THEN 3 WHEN distance_mi < 5.0 THEN 4 ELSE 5 END AS band,
    CASE WHEN distance_mi IS NULL OR isnan(distance_mi) THEN NULL
         WHEN distance_mi < 0.01 THEN '0.0 to < 0.01 mi' WHEN distance_mi < 0.1 THEN '0.01 to < 0.1 mi'
         WHEN distance_mi < 0.5 THEN '0.1 to < 0.5 mi' WHEN distance_mi < 1.0 THEN '0.5 to < 1.0 mi'
         WHEN distance_mi < 5.0 THEN '1.0 to < 5.0 mi' ELSE '>= 5.0 mi' END AS distance_band
  FROM clean_accidents
)
SELECT CAST(band AS INTEGER) AS band, distance_band, count(*) AS accidents_count,
       CAST(count_if(severity = 4) AS BIGINT) AS severe_count, 100.0 * count_if(severity = 4) / count(*) AS severe_pct
FROM b GROUP BY ALL
