-- The examples that the early warning must score.
SELECT now.city_id, now.observation_time, now.us_aqi, later.us_aqi > 100 AS unhealthy_in_6h
FROM air_quality_hourly AS now
SEMI JOIN cities USING (city_id)
JOIN air_quality_hourly AS later
    ON later.city_id = now.city_id AND later.observation_time = now.observation_time + INTERVAL 6 HOURS
WHERE now.us_aqi IS NOT NULL AND later.us_aqi IS NOT NULL AND now.observation_time >= '2025-11-01'
