WITH marked AS (
    SELECT
        *,
        coalesce(
            lag(us_aqi) OVER city > 100 AND lag(observation_time) OVER city + INTERVAL 1 HOUR = observation_time,
            false
        ) AS goes_on
    FROM air_quality_hourly
    WINDOW city AS (PARTITION BY city_id ORDER BY observation_time)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY city_id ORDER BY observation_time) AS episode
    FROM marked
    WHERE us_aqi > 100
)
SELECT
    city_id,
    min(observation_time) AS started_at,
    max(observation_time) AS ended_at,
    count(*) AS hour_count,
    max(us_aqi) AS peak_aqi,
    first(observation_time ORDER BY us_aqi DESC, observation_time) AS peak_time,
    avg(us_aqi) AS avg_aqi
FROM numbered
GROUP BY city_id, episode
