WITH winners AS (
    SELECT DISTINCT ON (city_id, observation_time) * EXCLUDE (update_id), 'air_quality' AS source
    FROM air_quality_updates SEMI JOIN cities USING (city_id)
    WHERE observation_time IS NOT NULL
    ORDER BY ingested_at DESC, update_id DESC
)
SELECT * FROM main.air_quality_hourly ANTI JOIN winners USING (city_id, observation_time)
UNION ALL BY NAME
SELECT * FROM winners
