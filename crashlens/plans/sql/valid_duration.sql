-- Accidents whose rounded duration is not negative.
SELECT id, duration_hr FROM (SELECT id, (sign((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) * ((abs((CAST(epoch(date_trunc('second', end_time)) AS BIGINT) - CAST(epoch(date_trunc('second', start_time)) AS BIGINT))) + 18) // 36)) / 100.0 AS duration_hr FROM accidents) WHERE duration_hr >= 0
