WITH places AS (
    SELECT
        *,
        regexp_replace(rtrim(latitude::TEXT, '0'), '\.$', '.0') AS lat,
        regexp_replace(rtrim(longitude::TEXT, '0'), '\.$', '.0') AS lon,
        unnest(['weather', 'air_quality', 'alerts']) AS source
    FROM cities
    WHERE is_active
)
SELECT
    source, city_id, city_name,
    CASE source
        WHEN 'weather' THEN 'https://weather.example/v1/forecast?latitude=' || lat || '&longitude=' || lon
            || '&hourly=temperature_2m%2Crelative_humidity_2m%2Capparent_temperature%2Cprecipitation%2Crain'
            || '%2Cweather_code%2Ccloud_cover%2Cwind_speed_10m%2Cwind_gusts_10m%2Csurface_pressure'
            || '&forecast_days=2&timezone=auto'
        WHEN 'air_quality' THEN 'https://air.example/v1/air-quality?latitude=' || lat || '&longitude=' || lon
            || '&hourly=us_aqi%2Cpm10%2Cpm2_5%2Ccarbon_monoxide%2Cnitrogen_dioxide%2Csulphur_dioxide'
            || '%2Cozone%2Cuv_index&forecast_days=2&timezone=auto'
        ELSE 'https://alerts.example/alerts/active?point=' || lat || '%2C' || lon
    END AS request_url,
    if(source = 'alerts', 'application/geo+json', NULL) AS accept_header,
    if(source = 'alerts', 1, 3) AS max_attempts,
    60 AS timeout_seconds
FROM places
WHERE source <> 'alerts' OR country = 'United States'
