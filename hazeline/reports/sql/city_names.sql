SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY city_name) AS position
FROM (
    SELECT 'explorer' AS list_name, city_name FROM (${hourly_history})
    UNION
    SELECT 'forecast', city_name FROM (${forecast_history})
)
