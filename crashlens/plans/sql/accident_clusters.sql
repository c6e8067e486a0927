-- Every dense point reaches all dense points of its cluster.
WITH RECURSIVE points AS (
    SELECT row_number() OVER () AS n, lat, lng, radians(lat) AS a, radians(lng) AS b
    FROM (SELECT DISTINCT id, start_lat AS lat, start_lng AS lng FROM accidents
          WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180)
), near AS (
    SELECT p.n AS one, q.n AS other
    FROM points p JOIN points q ON q.lat BETWEEN p.lat - 0.0073 AND p.lat + 0.0073
    WHERE 2 * 3958.8 * asin(least(1, sqrt(sin((p.a - q.a) / 2) ** 2 + cos(p.a) * cos(q.a) * sin((p.b - q.b) / 2) ** 2))) <= 0.5
), dense AS (
    SELECT one AS n FROM near GROUP BY one HAVING count(*) >= 5
), links AS (
    SELECT one, other FROM near WHERE one IN (FROM dense) AND other IN (FROM dense)
), reach AS (
    SELECT n AS start, n FROM dense
    UNION
    SELECT r.start, l.other FROM reach r JOIN links l ON l.one = r.n
), clusters AS (
    SELECT n, min(start) AS cluster FROM reach GROUP BY n
)
SELECT min(struct_pack(lat := p.lat, lng := p.lng)).lat AS south_lat, min(struct_pack(lat := p.lat, lng := p.lng)).lng AS south_lng,
       count(DISTINCT c.n) AS dense_count, count(DISTINCT near.other) AS points_count
FROM clusters c JOIN points p USING (n) JOIN near ON near.one = c.n
GROUP BY c.cluster
