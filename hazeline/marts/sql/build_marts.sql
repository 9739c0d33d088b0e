SELECT
    listed.model_name,
    if(listed.model_name LIKE 'stg%', 'view', 'table') AS materialization,
    count(built.model_name) AS row_count,
    if(listed.model_name = 'mart_data_quality_summary', NULL, count(DISTINCT city_id)) AS city_count,
    sum(us_aqi)::DECIMAL(28, 4) AS aqi_sum
FROM unnest([
    'stg_cities', 'stg_weather_hourly', 'stg_air_quality_hourly', 'mart_city_hourly_risk',
    'mart_latest_city_risk', 'mart_aqi_anomalies', 'mart_aqi_forecast_baseline', 'mart_city_weather_alerts',
    'mart_data_quality_summary', 'mart_bi_city_risk_summary', 'mart_bi_hourly_city_trends'
]) AS listed(model_name)
LEFT JOIN (${model_rows}) AS built ON built.model_name = listed.model_name
GROUP BY listed.model_name
