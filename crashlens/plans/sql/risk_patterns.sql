WITH r AS (
  SELECT severity, list_sort(list_filter([
    CASE WHEN amenity THEN 'amenity' END,
    CASE WHEN bump THEN 'bump' END,
    CASE WHEN crossing THEN 'crossing' END,
    CASE WHEN give_way THEN 'give_way' END,
    CASE WHEN junction THEN 'junction' END,
    CASE WHEN no_exit THEN 'no_exit' END,
    CASE WHEN railway THEN 'railway' END,
    CASE WHEN roundabout THEN 'roundabout' END,
    CASE WHEN station THEN 'station' END,
    CASE WHEN stop THEN 'stop' END,
    CASE WHEN traffic_calming THEN 'traffic_calming' END,
    CASE WHEN traffic_signal THEN 'traffic_signal' END,
    CASE WHEN turning_loop THEN 'turning_loop' END,
    'light=' || sunrise_sunset, 'weather=' || weather_condition], lambda x: x IS NOT NULL)) AS items
  FROM clean_accidents),
s AS (SELECT items, count(*) AS n, count(*) FILTER (severity = 4) AS severe FROM r GROUP BY items),
m AS (SELECT items, n, severe, unnest(range(1, 1 << len(items))) AS mask FROM s),
p AS (
  SELECT array_to_string(list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1), ' + ') AS pattern, CAST(sum(n) AS BIGINT) AS n, CAST(sum(severe) AS BIGINT) AS severe
  FROM m GROUP BY pattern)
SELECT pattern, n AS accidents_count, severe AS severe_count, (severe / n) / nullif((SELECT sum(severe) / sum(n) FROM s), 0) AS lift
FROM p WHERE 200 * n >= (SELECT sum(n) FROM s)
