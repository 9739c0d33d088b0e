-- The true numbers that the coverage sketches estimate.
SELECT
    source, ingested_at::DATE AS ingest_date,
    count(*) AS row_count,
    count(DISTINCT city_id) AS approx_cities,
    count(DISTINCT (city_id, observation_time)) AS approx_city_hours
FROM (
    SELECT 'weather' AS source, * FROM weather_updates
    UNION ALL BY NAME
    SELECT 'air_quality' AS source, * FROM air_quality_updates
)
WHERE city_id IS NOT NULL AND observation_time IS NOT NULL
GROUP BY ALL
