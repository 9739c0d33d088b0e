WITH hours(table_name, observed, ingested) AS (
    SELECT 'raw.weather_hourly', observation_time, ingested_at FROM weather_hourly
    UNION ALL SELECT 'raw.air_quality_hourly', observation_time, ingested_at FROM air_quality_hourly
    UNION ALL SELECT 'analytics.mart_city_hourly_risk', observation_time, latest_ingested_at
    FROM (${city_hourly_risk})
)
SELECT
    watched.table_name,
    count(hours.table_name) AS row_count,
    min(observed) AS earliest_observation_time,
    max(observed) AS latest_observation_time,
    max(ingested) AS latest_ingested_at,
    row_count - count(observed) AS missing_observation_time_count
FROM unnest(['raw.weather_hourly', 'raw.air_quality_hourly', 'analytics.mart_city_hourly_risk'])
    AS watched(table_name)
LEFT JOIN hours ON hours.table_name = watched.table_name
GROUP BY watched.table_name
