-- Accidents per filled time zone.
SELECT timezone, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
