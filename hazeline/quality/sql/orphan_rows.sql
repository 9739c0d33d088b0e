WITH children(table_name, city_id) AS (
    SELECT 'weather_hourly', city_id FROM weather_hourly
    UNION ALL SELECT 'air_quality_hourly', city_id FROM air_quality_hourly
    UNION ALL SELECT 'weather_alerts', city_id FROM weather_alerts
    UNION ALL SELECT 'api_requests', city_id FROM api_requests
    UNION ALL SELECT 'feed_responses', city_id FROM feed_responses
    UNION ALL SELECT 'weather_updates', city_id FROM weather_updates
    UNION ALL SELECT 'air_quality_updates', city_id FROM air_quality_updates
    UNION ALL SELECT 'alert_updates', city_id FROM alert_updates
)
SELECT *, count(*) AS row_count
FROM children ANTI JOIN cities USING (city_id)
WHERE city_id IS NOT NULL
GROUP BY ALL
