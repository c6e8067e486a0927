WITH r AS (
  SELECT report_no, feed, epoch_us(start_time) / 60e6 AS t, radians(start_lat) AS lat, radians(start_lng) AS lng,
    nullif(translate(trim(street, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS street
  FROM feed_reports WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180),
met AS (
  SELECT a.report_no AS one, b.report_no AS other, abs(a.t - b.t) AS minutes, a.street AS x, b.street AS y,
    2 * 3958.8 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS miles
  FROM r a JOIN r b ON a.feed <> b.feed AND b.t BETWEEN a.t - 30 AND a.t + 30 AND abs(a.lat - b.lat) < 0.001),
scored AS (
  SELECT one, other, round(1 - minutes / 30 + 1 - miles + CASE WHEN x IS NULL OR y IS NULL THEN 0
    ELSE 1 - levenshtein(CAST(x AS VARCHAR), CAST(y AS VARCHAR)) / greatest(length(x), length(y)) END, 6) AS score FROM met WHERE miles <= 1),
best AS (SELECT one, first(other ORDER BY score DESC, other) AS other, max(score) AS score FROM scored WHERE score >= 2 GROUP BY one)
SELECT a.one AS report_no, a.other AS other_report_no, a.score FROM best a JOIN best b ON a.other = b.one AND b.other = a.one WHERE a.one < a.other
