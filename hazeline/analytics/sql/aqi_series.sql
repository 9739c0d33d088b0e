SELECT city_id, max(observation_time) AS last_time, list(us_aqi::DOUBLE ORDER BY observation_time) AS series
FROM air_quality_hourly
WHERE us_aqi IS NOT NULL
GROUP BY city_id
