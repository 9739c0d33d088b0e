-- The profiles by which cities are segmented.
WITH shapes AS (
    SELECT
        city_id,
        avg(us_aqi) FILTER (hour(observation_time) BETWEEN 0 AND 5) / avg(us_aqi) AS night_ratio,
        avg(us_aqi) FILTER (hour(observation_time) BETWEEN 6 AND 11) / avg(us_aqi) AS morning_ratio,
        avg(us_aqi) FILTER (hour(observation_time) BETWEEN 12 AND 17) / avg(us_aqi) AS afternoon_ratio,
        avg(us_aqi) FILTER (hour(observation_time) BETWEEN 18 AND 23) / avg(us_aqi) AS evening_ratio
    FROM air_quality_hourly
    GROUP BY city_id
    HAVING avg(us_aqi) > 0
)
SELECT * FROM shapes WHERE COLUMNS(*) IS NOT NULL
