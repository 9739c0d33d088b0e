SELECT
    source,
    time_bucket(INTERVAL 3 HOURS, ingested_at) AS window_start,
    count(*) AS row_count,
    count(*) - count(observation_time) AS missing_observation_time_count,
    min(observation_time) AS earliest_observation_time,
    max(observation_time) AS latest_observation_time,
    max(ingested_at) AS latest_ingested_at
FROM (
    SELECT 'weather' AS source, update_id, observation_time, ingested_at FROM weather_updates
    UNION
    SELECT 'air_quality', update_id, observation_time, ingested_at FROM air_quality_updates
)
GROUP BY ALL
