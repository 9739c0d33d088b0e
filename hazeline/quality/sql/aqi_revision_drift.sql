WITH steps AS (
    SELECT
        *,
        abs(us_aqi - lag(us_aqi) OVER polls) AS step,
        category <> lag(category) OVER polls AS moves
    FROM (SELECT DISTINCT * FROM air_quality_updates)
    JOIN (${aqi_bands}) ON us_aqi > above AND us_aqi <= up_to
    WHERE city_id IS NOT NULL AND observation_time IS NOT NULL
    WINDOW polls AS (PARTITION BY city_id, observation_time ORDER BY ingested_at, update_id)
)
SELECT
    city_id, observation_time,
    count(*) AS version_count,
    first(us_aqi ORDER BY ingested_at, update_id) AS first_aqi,
    last(us_aqi ORDER BY ingested_at, update_id) AS last_aqi,
    max(step)::DECIMAL(28, 4) AS largest_step,
    count(*) FILTER (moves) AS category_changes
FROM steps
GROUP BY ALL
HAVING count(*) > 1
