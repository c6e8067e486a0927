-- Frequency of each value of the five mode-filled category columns.
SELECT column_name, value, count(*) AS n FROM (
    SELECT 'sunrise_sunset' AS column_name, sunrise_sunset AS value FROM accidents WHERE sunrise_sunset IS NOT NULL
    UNION ALL
    SELECT 'civil_twilight' AS column_name, civil_twilight AS value FROM accidents WHERE civil_twilight IS NOT NULL
    UNION ALL
    SELECT 'astronomical_twilight' AS column_name, astronomical_twilight AS value FROM accidents WHERE astronomical_twilight IS NOT NULL
    UNION ALL
    SELECT 'wind_direction' AS column_name, wind_direction AS value FROM accidents WHERE wind_direction IS NOT NULL
    UNION ALL
    SELECT 'weather_condition' AS column_name, weather_condition AS value FROM accidents WHERE weather_condition IS NOT NULL
) GROUP BY ALL
