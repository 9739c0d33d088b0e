WITH predictions AS (
    SELECT
        city_id, us_aqi,
        unnest(['avg_6', 'avg_12', 'previous']) AS method,
        unnest([rolling_avg_aqi_6h, rolling_avg_aqi_12h, previous_aqi::DOUBLE]) AS predicted
    FROM (${aqi_forecast_baseline})
    WHERE forecast_aqi_baseline IS NOT NULL
)
SELECT
    city_id, method,
    count(*) AS forecast_count,
    avg(abs(predicted - us_aqi)) AS mae,
    sqrt(avg((predicted - us_aqi) ** 2)) AS rmse,
    count(*) FILTER (predicted > above AND predicted <= up_to) AS category_hits
FROM predictions JOIN (${aqi_bands}) ON us_aqi > above AND us_aqi <= up_to
GROUP BY ALL
