-- Mean filled wind chill per severity, 2 decimals half up.
SELECT severity, CAST(round(avg(CAST(wind_chill_f AS DECIMAL(38,10))), 2) AS DOUBLE) AS windchillmean FROM clean_accidents GROUP BY ALL
