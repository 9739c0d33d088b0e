WITH ${tables_after_load},
written(table_name, city_id, written_at, measure) AS (
    SELECT 'weather_hourly', city_id, ingested_at, temperature_2m FROM weather_hourly
    UNION ALL SELECT 'air_quality_hourly', city_id, ingested_at, us_aqi FROM air_quality_hourly
    UNION ALL SELECT 'weather_alerts', city_id, ingested_at, NULL FROM weather_alerts
    UNION ALL SELECT 'api_requests', city_id, requested_at, NULL FROM api_requests
    UNION ALL SELECT 'api_requests', city_id, run_at, NULL FROM answers WHERE source <> 'alerts'
)
SELECT
    table_name, city_id,
    count(*) AS row_count,
    max(written_at) AS last_written_at,
    sum(measure)::DECIMAL(28, 4) AS measure_sum
FROM written
WHERE city_id IS NOT NULL
GROUP BY ALL
