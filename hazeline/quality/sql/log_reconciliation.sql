WITH sides AS (
    SELECT 'stored' AS side, * FROM air_quality_hourly
    UNION ALL BY NAME
    SELECT 'logged' AS side, * FROM (${replay_request_log}) WHERE air_quality_request_id IS NOT NULL
),
hours AS (
    SELECT
        city_id, observation_time,
        string_agg(side, '+' ORDER BY side) AS found,
        count(DISTINCT [us_aqi, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, uv_index])
            AS versions
    FROM sides
    GROUP BY ALL
)
SELECT
    city_id,
    count(*) FILTER (found = 'logged+stored' AND versions = 1) AS equal_hours,
    count(*) FILTER (versions = 2) AS differing_hours,
    count(*) FILTER (found = 'stored') AS stored_only_hours,
    count(*) FILTER (found = 'logged') AS logged_only_hours
FROM hours
GROUP BY ALL
