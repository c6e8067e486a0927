-- Mean rounded duration per severity, rounded again to 2 decimals half away from zero.
WITH d AS (SELECT severity, (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) AS h FROM clean_accidents)
SELECT severity, CAST(sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // (2 * count(h))) / 100.0 AS DOUBLE) AS mean_duration_by_severity FROM d GROUP BY ALL
