-- Accidents per filled traffic message code.
SELECT tmc, count(*) AS accidents_count FROM clean_accidents GROUP BY ALL
