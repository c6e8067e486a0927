-- Exact discrete quartiles of duration in hours per severity.
WITH d AS (SELECT severity, (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) / 100.0 AS v FROM clean_accidents),
c AS (SELECT severity, v, count(*) AS n FROM d WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT a.severity, a.v, sum(b.n) AS cum FROM c a JOIN c b ON a.severity IS NOT DISTINCT FROM b.severity AND b.v <= a.v GROUP BY ALL),
t AS (SELECT severity, sum(n) AS total FROM c GROUP BY ALL)
SELECT r.severity, min(v) FILTER (WHERE cum * 4 >= total) AS q25_duration_hr, min(v) FILTER (WHERE cum * 2 >= total) AS q50_duration_hr, min(v) FILTER (WHERE cum * 4 >= total * 3) AS q75_duration_hr
FROM r JOIN t ON r.severity IS NOT DISTINCT FROM t.severity GROUP BY r.severity
