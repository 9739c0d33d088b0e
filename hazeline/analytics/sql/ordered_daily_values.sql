-- The values, in order, among which the estimated percentiles must lie.
SELECT country, observation_time::DATE AS day, metric, list(value::DOUBLE ORDER BY value) AS ordered
FROM (FROM air_quality_hourly JOIN cities USING (city_id))
UNPIVOT (value FOR metric IN (us_aqi, pm2_5, pm10, ozone))
GROUP BY ALL
