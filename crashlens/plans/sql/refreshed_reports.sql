WITH a AS (
  SELECT state, severity, start_time, end_time FROM accidents UNION ALL SELECT state, severity, start_time, end_time FROM ingest_accident_csv),
s AS (SELECT state, severity, CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT) AS seconds FROM a),
d AS (SELECT state, severity, sign(seconds) * ((abs(seconds) + 18) // 36) AS h FROM s)
SELECT state, severity, count(*) AS accidents_count,
  CASE WHEN count(h) > 0 THEN CAST(sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // (2 * count(h))) / 100.0 AS DOUBLE) END AS mean_duration_hr
FROM d GROUP BY state, severity
