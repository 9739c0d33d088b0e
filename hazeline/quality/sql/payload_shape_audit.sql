WITH bodies AS (
    SELECT
        source, request_id,
        try(response_json -> 'hourly') AS hourly,
        coalesce(json_type(hourly, 'time') = 'ARRAY', false) AS is_timed,
        if(source = 'weather',
            ['temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation', 'rain',
                'weather_code', 'cloud_cover', 'wind_speed_10m', 'wind_gusts_10m', 'surface_pressure'],
            ['us_aqi', 'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
                'uv_index']) AS measures
    FROM api_requests
    WHERE source IN ('weather', 'air_quality')
),
findings AS (
    SELECT source, request_id, 'time' AS list_name, 'missing' AS finding FROM bodies WHERE NOT is_timed
    UNION
    SELECT source, request_id, name, CASE
        WHEN json_type(hourly, name) IS DISTINCT FROM 'ARRAY' THEN 'missing'
        WHEN json_array_length(hourly, name) < json_array_length(hourly, 'time') THEN 'short'
        WHEN json_array_length(hourly, name) > json_array_length(hourly, 'time') THEN 'long'
        ELSE 'aligned'
    END
    FROM (SELECT *, unnest(measures) AS name FROM bodies WHERE is_timed)
    UNION
    SELECT source, request_id, name, 'unknown'
    FROM (SELECT *, unnest(json_keys(hourly)) AS name FROM bodies WHERE is_timed)
    WHERE name <> 'time' AND NOT list_contains(measures, name)
)
SELECT source, list_name, finding, count(*) AS request_count, min(request_id) AS first_request_id
FROM findings
GROUP BY ALL
