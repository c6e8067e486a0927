-- What is known of the weeks of accident_forecast, with the count a year (364 days) before as the plain forecast to beat.
WITH days AS (
    SELECT state, start_time::DATE AS day, max(start_time::DATE) OVER () AS last_day FROM accidents WHERE state IS NOT NULL
), weeks AS (
    SELECT state, last_day - 7 * w::INT - 6 AS week_start, w FROM (SELECT DISTINCT state, last_day FROM days), range(-8, 8) r(w)
)
SELECT state, week_start,
       CASE WHEN w >= 0 THEN (SELECT count(*) FROM days d WHERE d.state = weeks.state AND d.day BETWEEN week_start AND week_start + 6) END AS accidents_count,
       (SELECT count(*) FROM days d WHERE d.state = weeks.state AND d.day BETWEEN week_start - 364 AND week_start - 358) AS year_before
FROM weeks
