SELECT DISTINCT ON (city_id) *, 1::BIGINT AS rn
FROM (${city_hourly_risk})
WHERE us_aqi IS NOT NULL
ORDER BY city_id, observation_time DESC
