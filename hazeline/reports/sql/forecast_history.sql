SELECT
    city_id, city_name, state_region, country, observation_time, us_aqi, COLUMNS('^forecast_'),
    pm2_5, pm10, ozone, environmental_risk_score, risk_label
FROM (${aqi_forecast_baseline})
WHERE forecast_aqi_baseline IS NOT NULL
