SELECT s.id, w.root_id, w.depth, w.crashes_count FROM secondary_accidents s LEFT JOIN (
  WITH RECURSIVE walk AS (
    SELECT id, primary_id AS place, 1 AS depth FROM secondary_accidents
    UNION ALL
    SELECT walk.id, s.primary_id, depth + 1 FROM walk JOIN secondary_accidents s ON s.id = walk.place WHERE depth < 500)
  SELECT id, place AS root_id, CAST(depth AS BIGINT) AS depth, count(*) OVER (PARTITION BY place) + 1 AS crashes_count
  FROM walk WHERE place NOT IN (SELECT id FROM secondary_accidents)) w ON w.id = s.id
