SELECT
    city_id, city_name, state_region, country, observation_time,
    strftime(observation_time ${as_display_time}) AS observation_time_mt,
    us_aqi, rolling_avg_aqi_24h, aqi_z_score, environmental_risk_score, risk_label, pm2_5, pm10, ozone
FROM (${aqi_anomalies})
WHERE is_aqi_anomaly
