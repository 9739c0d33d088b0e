SELECT
    city_id, source,
    count(observation_time) AS row_count,
    max(observation_time) AS latest_observation_time,
    max(ingested_at) AS latest_ingested_at,
    floor((epoch_us((${stored_clock})) - epoch_us(max(ingested_at))) / 60e6)::BIGINT AS age_minutes,
    coalesce(max(ingested_at) + INTERVAL 3 HOURS < (${stored_clock}), true) AS is_stale
FROM (SELECT city_id, unnest(['weather', 'air_quality']) AS source FROM cities WHERE is_active)
LEFT JOIN (${stored_hours}) USING (city_id, source)
GROUP BY city_id, source
