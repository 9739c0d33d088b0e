-- The air-quality hours in a relation called bodies.
SELECT
    * EXCLUDE (hourly),
    try_cast(hourly -> 'us_aqi' ->> position AS DECIMAL(12, 4)) AS us_aqi,
    try_cast(hourly -> 'pm10' ->> position AS DECIMAL(12, 4)) AS pm10,
    try_cast(hourly -> 'pm2_5' ->> position AS DECIMAL(12, 4)) AS pm2_5,
    try_cast(hourly -> 'carbon_monoxide' ->> position AS DECIMAL(12, 4)) AS carbon_monoxide,
    try_cast(hourly -> 'nitrogen_dioxide' ->> position AS DECIMAL(12, 4)) AS nitrogen_dioxide,
    try_cast(hourly -> 'sulphur_dioxide' ->> position AS DECIMAL(12, 4)) AS sulphur_dioxide,
    try_cast(hourly -> 'ozone' ->> position AS DECIMAL(12, 4)) AS ozone,
    try_cast(hourly -> 'uv_index' ->> position AS DECIMAL(12, 4)) AS uv_index
FROM (${listed_hours})
