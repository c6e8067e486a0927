WITH starts AS (
    SELECT state, county, id, start_time, severity,
           start_time - lag(start_time) OVER (PARTITION BY state, county ORDER BY start_time, id, severity) AS pause
    FROM (SELECT DISTINCT state, county, id, start_time, severity FROM accidents)
), series AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY state, county ORDER BY start_time, id, severity ROWS UNBOUNDED PRECEDING) AS series
    FROM starts
)
SELECT state, county, min(start_time) AS first_start, max(start_time) AS last_start,
       count(DISTINCT id) AS accidents_count, count(DISTINCT id) FILTER (severity = 4) AS severe_count
FROM series GROUP BY state, county, series HAVING count(DISTINCT id) >= 3
