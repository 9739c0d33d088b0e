SELECT 'weather' AS source, city_id, observation_time, ingested_at FROM weather_hourly
UNION ALL
SELECT 'air_quality', city_id, observation_time, ingested_at FROM air_quality_hourly
