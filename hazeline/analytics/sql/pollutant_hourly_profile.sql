SELECT
    country, pollutant, hour(observation_time)::INT AS observation_hour,
    count(*) AS reading_count,
    avg(value) AS avg_value,
    median(value::DOUBLE) AS median_value,
    max(value) AS max_value
FROM (FROM air_quality_hourly JOIN cities USING (city_id))
UNPIVOT (value FOR pollutant IN (pm2_5, pm10, ozone, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide))
GROUP BY ALL
