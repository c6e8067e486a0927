WITH starts AS (
  SELECT DISTINCT id, epoch_us(start_time) AS t, radians(start_lat) AS lat, radians(start_lng) AS lng FROM accidents
  WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180),
pairs AS (
  SELECT a.id, b.id AS earlier, min(a.t - b.t) AS gap FROM starts a JOIN starts b ON b.t < a.t AND b.t >= a.t - 7200000000
  WHERE a.id <> b.id AND 2 * 3958.8 * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) <= 2
  GROUP BY a.id, b.id)
SELECT id, count(*) AS earlier_count, first(earlier ORDER BY gap, earlier) AS primary_id FROM pairs GROUP BY id
