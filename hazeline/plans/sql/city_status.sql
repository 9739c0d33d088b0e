-- Each city's key figures from all marts, at the time in a relation called clock.
SELECT
    city_id, alerts.city_name,
    coalesce(hours, 0) AS hour_count, coalesce(severe, 0) AS severe_hours, coalesce(spikes, 0) AS anomaly_count,
    latest_observation_time, us_aqi, environmental_risk_score, risk_label, latest_ingested_at,
    forecast_mae, active_alert_count, highest_alert_severity
FROM (${alert_summary}) AS alerts
LEFT JOIN (${bi_city_risk_summary}) USING (city_id)
LEFT JOIN (
    SELECT city_id, count(*) AS hours, count(*) FILTER (risk_label = 'Severe') AS severe
    FROM (${city_hourly_risk}) GROUP BY ALL
) USING (city_id)
LEFT JOIN (
    SELECT city_id, count(*) AS spikes FROM (${aqi_anomalies}) WHERE is_aqi_anomaly GROUP BY ALL
) USING (city_id)
LEFT JOIN (
    SELECT city_id, avg(forecast_absolute_error) AS forecast_mae FROM (${aqi_forecast_baseline}) GROUP BY ALL
) USING (city_id)
