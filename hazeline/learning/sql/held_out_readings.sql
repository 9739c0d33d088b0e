-- The rows that the learned forecast must score.
SELECT city_id, observation_time, us_aqi, forecast_aqi_baseline
FROM (${forecast_history})
WHERE observation_time >= '2025-11-01'
