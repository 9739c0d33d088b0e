WITH air_quality_hourly AS (${upsert_air_quality})
SELECT city_id, observation_time, us_aqi, rolling_avg_aqi_24h, rolling_std_aqi_24h, aqi_z_score
FROM (${aqi_anomalies})
WHERE is_aqi_anomaly
