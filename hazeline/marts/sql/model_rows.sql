-- The rows of all views and marts in one relation; a column is null where a model lacks it.
SELECT 'stg_cities' AS model_name, * FROM (${stg_cities})
UNION ALL BY NAME SELECT 'stg_weather_hourly' AS model_name, * FROM (${stg_weather_hourly})
UNION ALL BY NAME SELECT 'stg_air_quality_hourly' AS model_name, * FROM (${stg_air_quality_hourly})
UNION ALL BY NAME SELECT 'mart_city_hourly_risk' AS model_name, * FROM (${city_hourly_risk})
UNION ALL BY NAME SELECT 'mart_latest_city_risk' AS model_name, * FROM (${latest_city_risk})
UNION ALL BY NAME SELECT 'mart_aqi_anomalies' AS model_name, * FROM (${aqi_anomalies})
UNION ALL BY NAME SELECT 'mart_aqi_forecast_baseline' AS model_name, * FROM (${aqi_forecast_baseline})
UNION ALL BY NAME SELECT 'mart_city_weather_alerts' AS model_name, * FROM (${city_weather_alerts})
UNION ALL BY NAME SELECT 'mart_data_quality_summary' AS model_name, * FROM (${data_quality_summary})
UNION ALL BY NAME SELECT 'mart_bi_city_risk_summary' AS model_name, * FROM (${bi_city_risk_summary})
UNION ALL BY NAME SELECT 'mart_bi_hourly_city_trends' AS model_name, * FROM (${bi_hourly_city_trends})
