-- Means of temperature and pressure over present values.
SELECT avg(temperature_f) FILTER (WHERE NOT isnan(temperature_f)) AS temperature_f_mean, avg(pressure_in) FILTER (WHERE NOT isnan(pressure_in)) AS pressure_in_mean FROM accidents
