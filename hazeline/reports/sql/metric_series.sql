SELECT
    city_id, city_name, observation_time,
    unnest(['pollutants', 'pollutants', 'pollutants', 'weather', 'weather', 'weather']) AS chart,
    unnest(['pm2_5', 'pm10', 'ozone', 'apparent_temperature_f', 'wind_speed_10m', 'uv_index']) AS metric,
    unnest([pm2_5, pm10, ozone, apparent_temperature_f, wind_speed_10m, uv_index])::DOUBLE AS metric_value
FROM (${city_hourly_risk})
UNION ALL
SELECT
    city_id, city_name, observation_time, 'forecast',
    unnest(['us_aqi', 'forecast_aqi_baseline']), unnest([us_aqi::DOUBLE, forecast_aqi_baseline])
FROM (${forecast_history})
