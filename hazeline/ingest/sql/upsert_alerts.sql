WITH winners AS (
    SELECT DISTINCT ON (alert_id) * EXCLUDE (update_id), 'alerts' AS source
    FROM alert_updates
    WHERE alert_id <> '' AND (city_id IS NULL OR city_id IN (SELECT city_id FROM cities))
    ORDER BY ingested_at DESC, update_id DESC
)
SELECT * FROM main.weather_alerts ANTI JOIN winners USING (alert_id)
UNION ALL BY NAME
SELECT * FROM winners
