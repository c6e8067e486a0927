WITH a AS (
  SELECT row_number() OVER () AS n, id, start_lat, start_lng FROM accidents
  WHERE (airport_code IS NULL OR airport_code NOT IN (SELECT airport_code FROM airports))
    AND start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180),
d AS (
  SELECT n, id, airport_code, round(2 * 3958.8 * asin(least(1, sqrt(sin(radians(start_lat - lat) / 2) ** 2
    + cos(radians(start_lat)) * cos(radians(lat)) * sin(radians(start_lng - lng) / 2) ** 2))), 3) AS distance_mi
  FROM a CROSS JOIN airports WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)
SELECT id, CAST(rank AS INT) AS station_rank, airport_code, distance_mi
FROM (SELECT *, row_number() OVER (PARTITION BY n ORDER BY distance_mi, airport_code) AS rank FROM d) WHERE rank <= 3
