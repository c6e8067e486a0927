-- Mean of each filled numeric weather reading per severity.
SELECT severity, avg(temperature_f) AS temperature_f_mean, avg(wind_chill_f) AS wind_chill_f_mean, avg(humidity_pct) AS humidity_pct_mean, avg(pressure_in) AS pressure_in_mean, avg(visibility_mi) AS visibility_mi_mean, avg(wind_speed_mph) AS wind_speed_mph_mean, avg(precipitation_in) AS precipitation_in_mean FROM clean_accidents GROUP BY ALL
