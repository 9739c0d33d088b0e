WITH versions AS (
    SELECT DISTINCT ON (city_id, observation_time) *
    FROM air_quality_updates
    WHERE observation_time IS NOT NULL
    ORDER BY ingested_at DESC, update_id DESC
)
SELECT DISTINCT ON (city_id) city_id, city_name, observation_time, us_aqi, category AS aqi_category, ingested_at
FROM versions JOIN cities USING (city_id) JOIN (${aqi_bands}) ON us_aqi > above AND us_aqi <= up_to
ORDER BY observation_time DESC
