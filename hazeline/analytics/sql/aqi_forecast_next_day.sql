WITH RECURSIVE steps AS (
    SELECT *, 0 AS hours_ahead FROM (${aqi_series})
    UNION ALL
    SELECT city_id, last_time, list_append(series[-6:], list_avg(series[-6:])), hours_ahead + 1
    FROM steps
    WHERE hours_ahead < 24
)
SELECT city_id, hours_ahead, last_time + to_hours(hours_ahead) AS forecast_time, series[-1] AS forecast_aqi
FROM steps
WHERE hours_ahead > 0
