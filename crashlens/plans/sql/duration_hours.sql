-- Each accident's duration in hours, whole seconds, 2 decimals half away from zero.
SELECT id, (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) / 100.0 AS duration_hr FROM accidents
