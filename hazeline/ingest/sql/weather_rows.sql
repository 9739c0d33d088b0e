-- The weather hours in a relation called bodies.
SELECT
    * EXCLUDE (hourly),
    try_cast(hourly -> 'temperature_2m' ->> position AS DECIMAL(12, 4)) AS temperature_2m,
    try_cast(hourly -> 'relative_humidity_2m' ->> position AS DECIMAL(12, 4)) AS relative_humidity_2m,
    try_cast(hourly -> 'apparent_temperature' ->> position AS DECIMAL(12, 4)) AS apparent_temperature,
    try_cast(hourly -> 'precipitation' ->> position AS DECIMAL(12, 4)) AS precipitation,
    try_cast(hourly -> 'rain' ->> position AS DECIMAL(12, 4)) AS rain,
    try_cast(hourly -> 'weather_code' ->> position AS DECIMAL(9, 0))::INT AS weather_code,
    try_cast(hourly -> 'cloud_cover' ->> position AS DECIMAL(12, 4)) AS cloud_cover,
    try_cast(hourly -> 'wind_speed_10m' ->> position AS DECIMAL(12, 4)) AS wind_speed_10m,
    try_cast(hourly -> 'wind_gusts_10m' ->> position AS DECIMAL(12, 4)) AS wind_gusts_10m,
    try_cast(hourly -> 'surface_pressure' ->> position AS DECIMAL(12, 4)) AS surface_pressure
FROM (${listed_hours})
