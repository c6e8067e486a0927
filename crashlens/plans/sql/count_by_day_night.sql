-- Accidents by filled day/night flag.
SELECT sunrise_sunset, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
