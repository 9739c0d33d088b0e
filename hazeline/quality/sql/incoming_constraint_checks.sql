WITH declared(table_name, filled, unique_key) AS (VALUES
    ('incoming_cities', ['city_name', 'country', 'latitude', 'longitude', 'timezone'],
        'city_name,state_region,country'),
    ('weather_updates', ['city_id', 'observation_time'], 'city_id,observation_time'),
    ('air_quality_updates', ['city_id', 'observation_time'], 'city_id,observation_time'),
    ('alert_updates', ['alert_id'], 'alert_id')
),
rules AS (
    SELECT table_name, unnest(filled) AS column_name, 'not_null' AS test_name FROM declared
    UNION ALL
    SELECT table_name, unique_key, 'unique' FROM declared
),
hourly AS (
    SELECT 'weather_updates' AS table_name, city_id, observation_time FROM weather_updates
    UNION ALL
    SELECT 'air_quality_updates', city_id, observation_time FROM air_quality_updates
),
cells(table_name, column_name, value) AS (
    SELECT
        'incoming_cities',
        unnest(['city_name', 'country', 'latitude', 'longitude', 'timezone', 'city_name,state_region,country']),
        unnest([city_name, country, latitude::TEXT, longitude::TEXT, timezone,
            hex(city_name) || ',' || hex(state_region) || ',' || hex(country)])
    FROM incoming_cities
    UNION ALL
    SELECT
        table_name,
        unnest(['city_id', 'observation_time', 'city_id,observation_time']),
        unnest([city_id::TEXT, observation_time::TEXT, city_id || ',' || observation_time])
    FROM hourly
    UNION ALL
    SELECT 'alert_updates', 'alert_id', alert_id FROM alert_updates
)
SELECT * FROM (${rule_results})
