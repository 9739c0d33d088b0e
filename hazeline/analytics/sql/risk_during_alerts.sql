SELECT
    alert_id, alert.city_id, event, severity,
    count(observation_time) AS hour_count,
    avg(us_aqi) AS avg_aqi,
    max(us_aqi) AS max_aqi,
    max(environmental_risk_score) AS max_risk_score,
    max(wind_gusts_10m) AS max_wind_gusts
FROM weather_alerts AS alert
LEFT JOIN (${city_hourly_risk}) AS risk
    ON risk.city_id = alert.city_id
    AND observation_time >= coalesce(effective_at, '-infinity')
    AND observation_time < coalesce(expires_at, 'infinity')
WHERE coalesce(status, 'Actual') = 'Actual'
GROUP BY ALL
