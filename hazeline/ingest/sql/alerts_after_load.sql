-- The stored table after loading a relation called answers.
WITH winners AS (
    SELECT DISTINCT ON (alert_id)
        alert.* EXCLUDE (response_id, position, has_unreadable_time), source, run_at AS ingested_at
    FROM (${flatten_alerts}) AS alert JOIN answers USING (response_id)
    ORDER BY run_at DESC, run_id DESC, city_name DESC, alert.city_id DESC, position DESC
)
SELECT * FROM main.weather_alerts ANTI JOIN winners USING (alert_id)
UNION ALL BY NAME
SELECT * FROM winners
