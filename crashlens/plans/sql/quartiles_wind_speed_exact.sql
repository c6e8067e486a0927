-- Exact discrete quartiles of filled wind speed per severity.
WITH c AS (SELECT severity, wind_speed_mph AS v, count(*) AS n FROM clean_accidents WHERE wind_speed_mph IS NOT NULL GROUP BY ALL),
r AS (SELECT a.severity, a.v, sum(b.n) AS cum FROM c a JOIN c b ON a.severity IS NOT DISTINCT FROM b.severity AND b.v <= a.v GROUP BY ALL),
t AS (SELECT severity, sum(n) AS total FROM c GROUP BY ALL)
SELECT r.severity, min(v) FILTER (WHERE cum * 4 >= total) AS q25_wind_speed, min(v) FILTER (WHERE cum * 2 >= total) AS q50_wind_speed, min(v) FILTER (WHERE cum * 4 >= total * 3) AS q75_wind_speed
FROM r JOIN t ON r.severity IS NOT DISTINCT FROM t.severity GROUP BY r.severity
