WITH ${tables_after_merge}
SELECT
    city_id, observation_time, risk.us_aqi, risk.environmental_risk_score, risk.risk_label, latest_ingested_at,
    aqi_z_score, is_aqi_anomaly, forecast_aqi_baseline
FROM (${city_hourly_risk}) AS risk
LEFT JOIN (${aqi_anomalies}) USING (city_id, observation_time)
LEFT JOIN (${aqi_forecast_baseline}) USING (city_id, observation_time)
