WITH ${tables_after_load},
sizes(source, table_rows, measure_sum) AS (
    SELECT 'weather', count(*), sum(temperature_2m) FROM weather_hourly
    UNION ALL SELECT 'air_quality', count(*), sum(us_aqi) FROM air_quality_hourly
    UNION ALL SELECT 'alerts', count(*), NULL FROM weather_alerts
),
logged AS (SELECT source FROM api_requests UNION ALL SELECT source FROM answers WHERE source <> 'alerts')
SELECT
    source, table_rows,
    (SELECT count(*) FROM logged WHERE logged.source = sizes.source) AS log_rows,
    measure_sum::DECIMAL(28, 4) AS measure_sum
FROM sizes
