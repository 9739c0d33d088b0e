WITH declared(table_name, filled, has_unique_city) AS (VALUES
    ('stg_cities', ['city_name', 'country'], true),
    ('stg_weather_hourly', ['observation_time'], false),
    ('stg_air_quality_hourly', ['observation_time'], false),
    ('mart_city_hourly_risk', ['observation_time'], false),
    ('mart_latest_city_risk', ['observation_time'], true),
    ('mart_bi_city_risk_summary', ['city_name', 'latest_observation_time'], true),
    ('mart_bi_hourly_city_trends', ['city_name', 'observation_time'], false),
    ('mart_aqi_anomalies', ['observation_time', 'us_aqi', 'is_aqi_anomaly'], false),
    ('mart_aqi_forecast_baseline', ['observation_time', 'us_aqi'], false),
    ('mart_city_weather_alerts',
        ['city_name', 'active_alert_count', 'highest_alert_severity', 'has_active_alert'], true)
),
rules AS (
    SELECT table_name, unnest(['city_id'] || filled) AS column_name, 'not_null' AS test_name FROM declared
    UNION ALL
    SELECT table_name, 'city_id', 'unique' FROM declared WHERE has_unique_city
),
cells AS (
    FROM (SELECT model_name AS table_name, COLUMNS(* EXCLUDE (model_name, table_name))::TEXT FROM (${model_rows}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        city_id, city_name, country, observation_time, latest_observation_time, us_aqi, is_aqi_anomaly,
        active_alert_count, highest_alert_severity, has_active_alert
    ))
)
SELECT * RENAME (table_name AS model_name) FROM (${rule_results})
