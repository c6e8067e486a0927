-- Accidents near each road feature.
UNPIVOT (SELECT CAST(count_if(amenity) AS BIGINT) AS amenity, CAST(count_if(bump) AS BIGINT) AS bump, CAST(count_if(crossing) AS BIGINT) AS crossing, CAST(count_if(give_way) AS BIGINT) AS give_way, CAST(count_if(junction) AS BIGINT) AS junction, CAST(count_if(no_exit) AS BIGINT) AS no_exit, CAST(count_if(railway) AS BIGINT) AS railway, CAST(count_if(roundabout) AS BIGINT) AS roundabout, CAST(count_if(station) AS BIGINT) AS station, CAST(count_if(stop) AS BIGINT) AS stop, CAST(count_if(traffic_calming) AS BIGINT) AS traffic_calming, CAST(count_if(traffic_signal) AS BIGINT) AS traffic_signal, CAST(count_if(turning_loop) AS BIGINT) AS turning_loop FROM clean_accidents)
ON COLUMNS(*) INTO NAME reason VALUE count
